"""Cosine and inner product searches return the same results as a brute-force search."""

import math

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import lit

from rxlists.llm import cosine_search, jobs, jobs_sql, product_search
from rxlists.llm.cosine_search import estimate_cosines, nearest_by_cosine, quantise
from rxlists.llm.product_search import top_k_by_inner_product, to_fixed_point

SCHEMA = "vec_id bigint, embedding array<double>"
INVALID_EMBEDDINGS = [
    None,
    [None] + [1.0] * 11,
    [math.nan] * 12,
    [-math.inf] + [1.0] * 11,
]


@pytest.fixture(scope="module")
def usable():
    """Return valid vectors by id. A third are duplicates; some are zero, shorter, huge or tiny."""
    vectors = np.random.default_rng(0).normal(size=(600, 12))
    vectors[::3] = vectors[0]
    vectors[[10, 20, 25]] *= [[0], [1e4], [1e-30]]
    return dict(enumerate([*vectors.tolist(), [1.0, 2.0], [2.0, 1.0]], -100))


@pytest.fixture
def table(spark, as_if_large, monkeypatch, usable):
    monkeypatch.setattr(cosine_search, "CANDIDATES_PER_TILE", 50)
    monkeypatch.setattr(cosine_search, "QUERIES_PER_TILE", 7)
    monkeypatch.setattr(product_search, "QUERIES_PER_TILE", 7)
    rows = [
        *usable.items(),
        *enumerate(INVALID_EMBEDDINGS, 1000),
        (5, usable[5]),
        (None, usable[5]),
    ]
    conflicting_columns = dict.fromkeys(
        ["score", "rank", "id", "vector", "length"], lit("x")
    )
    return spark.createDataFrame(rows, SCHEMA).withColumns(conflicting_columns)


def dot(left, right):
    return sum(x * y for x, y in zip(left, right))


def brute_force_top_k(vectors, score_fn, k):
    for query_id, query in vectors.items():
        candidate_ids = [
            i
            for i, vector in vectors.items()
            if i != query_id and len(vector) == len(query)
        ]
        if query_id % 5 == 0:
            top_k = sorted(
                (-score_fn(query, vectors[vec_id]), vec_id) for vec_id in candidate_ids
            )[:k]
            yield from (
                (query_id, rank, i, -neg_score)
                for rank, (neg_score, i) in enumerate(top_k, 1)
            )


def assert_same_neighbors(actual, expected):
    actual, expected = sorted(actual.collect()), sorted(expected)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-14
    )


def test_cosine_search_handles_edge_case_rows_across_blocks(table, usable):
    actual_df = nearest_by_cosine(
        table.filter("vec_id % 5 = 0"), table, 4, components_per_block=3000
    )
    nonzero_vectors = {
        vec_id: vector for vec_id, vector in usable.items() if any(vector)
    }
    expected = brute_force_top_k(
        nonzero_vectors, lambda a, b: dot(a, b) / math.sqrt(dot(a, a) * dot(b, b)), 4
    )
    assert_same_neighbors(actual_df, expected)


def test_inner_product_search_handles_edge_case_rows_across_blocks(table, usable):
    table = to_fixed_point(table, 64)
    actual_df = top_k_by_inner_product(
        table.filter("vec_id % 5 = 0"), table, 4, components_per_block=3000
    )
    fixed_point_vectors = {
        i: [math.floor(64 * x) for x in vector] for i, vector in usable.items()
    }
    assert_same_neighbors(actual_df, brute_force_top_k(fixed_point_vectors, dot, 4))


def test_inner_products_stay_exact_beyond_double_precision(spark):
    rows = [
        (0, [2**30, 1]),
        (1, [2**30, 1]),
        (2, [2**30, 2]),
        (3, [2**62, 0]),
        (4, [-(2**63), 0]),
    ]
    embeddings_df = spark.createDataFrame(
        rows, "vec_id bigint, embedding array<bigint>"
    )
    actual = sorted(
        top_k_by_inner_product(
            embeddings_df.filter("vec_id = 0"), embeddings_df, 9
        ).collect()
    )
    expected = [(3, 2**63 - 1), (2, 2**60 + 2), (1, 2**60 + 1), (4, -(2**63))]
    assert [(row.vec_id, row.score) for row in actual] == expected


@pytest.mark.parametrize("length", [1, 3, 64, 1500])
def test_quantisation_errors_stay_within_bounds(length):
    vectors = np.random.default_rng(length).standard_cauchy((200, length))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    estimates, error_bounds = estimate_cosines(quantise(vectors), quantise(vectors))

    assert (
        np.abs(estimates - unit_vectors @ unit_vectors.T) <= error_bounds[:, None]
    ).all()
    assert error_bounds.max() < 0.2


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(0, []), (1, None)]])
def test_returns_no_rows_without_candidates(spark, rows):
    embeddings_df = spark.createDataFrame(rows, SCHEMA)
    assert nearest_by_cosine(embeddings_df, embeddings_df, 3).isEmpty()
    assert top_k_by_inner_product(
        to_fixed_point(embeddings_df, 64), to_fixed_point(embeddings_df, 64), 3
    ).isEmpty()


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.cosine_neighbours, jobs_sql.COSINE_NEIGHBOURS_SQL),
        (jobs.product_neighbours, jobs_sql.PRODUCT_NEIGHBOURS_SQL),
    ],
    ids=["cosine", "product"],
)
def test_jobs_match_reference_sql(spark, sample_dir, job, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        assert_same_neighbors(job(spark, sample_dir), connection.sql(sql).fetchall())
