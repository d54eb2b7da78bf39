"""Test the skew-safe operators against naive reference implementations."""

from itertools import combinations
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    first,
    lag,
    last,
    levenshtein,
    row_number,
    spark_partition_id,
)

from rxlists.operators.common.components import connected_components
from rxlists.operators.common.edit_distance import (
    edit_distance_join,
    find_one_edit_links,
)
from rxlists.operators.common.joins import salted_join
from rxlists.operators.common.ordered import scan_in_order
from tests.support.tables import assert_rows_equal

pytestmark = pytest.mark.usefixtures("as_if_large")


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def find_connected_components(edges: list[tuple]) -> set[frozenset]:
    components: set[frozenset] = set()
    for edge in edges:
        overlapping = {component for component in components if component & set(edge)}
        components = components - overlapping | {frozenset(edge).union(*overlapping)}
    return components


def generate_random_texts(
    seed: int, count: int, alphabet: str, max_length: int
) -> set[str]:
    rng = Random(seed)
    return {
        "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))
        for _ in range(count)
    }


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = spark.range(300).selectExpr("IF(id < 100, 1, nullif(id % 30, 7)) AS key", "id")
    lookup_df = spark.range(25).selectExpr("int(id % 20) AS key", "id AS value")

    joined_df = salted_join(df, lookup_df, ["key"], spread_by=["id"], how=how)

    assert_rows_equal(joined_df, df.join(lookup_df, "key", how).collect())


@pytest.mark.parametrize("hot_key", ["1", "NULL"])
def test_salted_join_distributes_hot_key_across_partitions(spark, hot_key):
    df = spark.range(2000).selectExpr(f"IF(id < 1900, {hot_key}, id) AS key", "id")

    joined_df = salted_join(df, df.groupBy("key").count(), ["key"], ["id"], "left")

    assert (
        max(
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 700
    )


def test_salted_join_distributes_duplicate_rows_across_partitions(spark):
    df = spark.range(0, 2000, numPartitions=40).selectExpr("id div 2000 AS key")

    joined_df = salted_join(df, df.groupBy("key").count(), ["key"], spread_by=["key"])

    assert (
        max(
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 1000
    )


def test_scan_in_order_matches_window_functions(spark):
    df = spark.range(1000).selectExpr(
        "IF(id % 5 = 0, id % 7, 3) AS key",
        "id",
        "IF(id IN (2, 35, 998), id, NULL) AS rare",
    )
    sparse_col = col("rare")
    window = Window.partitionBy("key").orderBy("id")

    scanned_df = scan_in_order(
        df,
        ["key"],
        ["id"],
        {"a": sparse_col, "b": col("id")},
        {"c": sparse_col},
        position="d",
    )

    expected_df = df.select(
        "*",
        last(sparse_col, True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        lag("id").over(window),
        first(sparse_col, True).over(window.rowsBetween(1, Window.unboundedFollowing)),
        row_number().over(window),
    )
    assert_rows_equal(scanned_df, expected_df.collect())


def test_connected_components_handles_long_chain_star_and_cycle(spark):
    chain = [f"ç{number}" for number in Random(1).sample(range(200), 200)]
    edges = [*zip(chain, chain[1:]), *[("hub", f"{number}") for number in range(50)]]
    edges += [("x", "y"), ("y", "z"), ("z", "x"), ("y", "x"), ("alone", "alone")]

    roots_df = connected_components(spark.createDataFrame(edges, "a string, b string"))

    components = find_connected_components(edges)
    assert_rows_equal(
        roots_df,
        [(node, min(nodes)) for nodes in components for node in nodes - {min(nodes)}],
    )


@pytest.mark.parametrize("max_distance", [1, 2])
def test_edit_distance_join_finds_all_matches_when_buckets_are_split(
    spark, max_distance
):
    texts, candidates = (
        {
            text + suffix
            for text in generate_random_texts(seed, 70, "ABC", 5)
            for suffix in ("", "TAB")
        }
        for seed in (1, 2)
    )

    pairs_df = edit_distance_join(
        spark.createDataFrame([(1, text) for text in texts], "site int, text string"),
        spark.createDataFrame(
            [(n, c) for c in candidates for n in (1, 2)], ["site", "candidate"]
        ),
        within=["site"],
        max_distance=max_distance,
        bucket_size=8,
    )

    distances = {(a, b): edit_distance(a, b) for a in texts for b in candidates}
    assert_rows_equal(
        pairs_df, [(1, *pair, d) for pair, d in distances.items() if d <= max_distance]
    )


def test_edit_distance_join_handles_long_common_prefix_and_suffix(spark):
    prefix, suffix = "UZUN" * 300, "METIN" * 300
    infixes = generate_random_texts(4, 150, "ABC", 4)
    candidates_df = spark.createDataFrame(
        [(1, prefix + infix + suffix) for infix in infixes], ["site", "candidate"]
    )
    affixes = [
        (prefix, suffix),
        (prefix[1:], suffix),
        ("X" + prefix, suffix[:-1]),
        (prefix, suffix + "XY"),
        ("", ""),
    ]
    texts_df = spark.createDataFrame(
        [
            (1, start + infix + end)
            for start, end in affixes
            for infix in ("", "ABC", "CABA")
        ],
        ["site", "text"],
    )

    pairs_df = edit_distance_join(
        texts_df, candidates_df, ["site"], max_distance=2, bucket_size=8
    )

    all_pairs_df = texts_df.join(candidates_df, "site").withColumn(
        "d", levenshtein("text", "candidate", 2)
    )
    assert_rows_equal(pairs_df, all_pairs_df.filter("d >= 0").collect())


def test_one_edit_links_yield_same_components_as_brute_force(spark):
    texts = generate_random_texts(3, 250, "ABCDEF", 6)

    edges_df = find_one_edit_links(
        spark.createDataFrame([(text, text) for text in texts], ["id", "text"])
    )

    brute_force_edges = [
        pair for pair in combinations(texts, 2) if edit_distance(*pair) == 1
    ]
    assert find_connected_components(edges_df.collect()) == find_connected_components(
        brute_force_edges
    )
