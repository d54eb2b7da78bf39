"""Tests that mixture targets respect the weights and upsampling cap, and copy counts match them."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rxlists.llm import mixing
from rxlists.llm.jobs import mixture_report
from rxlists.llm.mixing import MixtureConfig, mix_sources, plan_copies, word_count
from tests.llm.support import EDGE_CASE_ROWS, to_multiset, make_documents_df

# In code-point order, these sources get weights 1, 2, 3, 1 and 2. Each document has two words.
N_DOCUMENTS = {"": 6000, "Z": 50, "a": 1400, "é": 1050, None: 1500}


@pytest.fixture(scope="module")
def corpus(spark):
    sources = [source for source, n in N_DOCUMENTS.items() for _ in range(n)]
    return make_documents_df(
        spark, [(i, "two\x0bwords", source) for i, source in enumerate(sources)]
    )


@pytest.mark.parametrize("broadcast_bytes", [0, mixing.MAX_BROADCAST_BYTES])
def test_redistributes_excess_and_approximates_targets(
    corpus, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(mixing, "MAX_BROADCAST_BYTES", broadcast_bytes)
    plan = plan_copies(corpus, MixtureConfig((1, 2, 3), volume=1.2)).groupBy(
        "document.source", "target"
    )
    rows = plan.agg(F.sum("copies"), F.min("copies"), F.max("copies")).collect()

    # Of 24,000 words, "Z" is capped at 300. "a" only hits its 8,400 cap after redistribution.
    expected_targets = {"": 3825, "Z": 300, "a": 8400, "é": 3825, None: 7650}
    assert {row.source: row.target for row in rows} == expected_targets
    for source, target, n_copies, min_copies, max_copies in rows:
        assert 2 * n_copies == pytest.approx(target, rel=0.05)
        sampling_rate = target / (2 * N_DOCUMENTS[source])
        assert (min_copies, max_copies) == (sampling_rate // 1, -(-sampling_rate // 1))


def test_sampling_depends_on_seed_not_partitioning(corpus):
    def sample_ids(df, seed):
        return to_multiset(
            mix_sources(df, MixtureConfig({"": 1, None: 1}, 0.5, seed=seed)).select(
                "doc_id"
            )
        )

    baseline = sample_ids(corpus, 1)
    assert (
        baseline
        == sample_ids(corpus.repartition(5, "doc_id"), 1)
        != sample_ids(corpus, 2)
    )
    assert not any(6000 <= doc_id < 8500 for (doc_id,) in baseline)


def test_upsampling_preserves_edge_case_rows(spark, as_if_large):
    documents = make_documents_df(spark, [*EDGE_CASE_ROWS, (8, None, "silent")])
    mixed = mix_sources(documents, MixtureConfig((1,), volume=2))

    assert mixed.schema == documents.schema
    assert to_multiset(mixed) == to_multiset(
        make_documents_df(spark, EDGE_CASE_ROWS * 2)
    )


def test_word_count(spark):
    expected_counts = {None: 0, "": 0, " \t": 0, "a b\x1cc": 1, "\ra\x0bb\x0c c\n": 3}
    documents = make_documents_df(spark, enumerate(expected_counts))
    assert (
        dict(documents.select("text", word_count(col("text"))).collect())
        == expected_counts
    )


def test_empty_table(spark):
    assert mix_sources(make_documents_df(spark, []), MixtureConfig((1, 2))).isEmpty()


def test_mixture_report_on_sample_corpus(spark, sample_dir):
    rows = mixture_report(spark, sample_dir).collect()

    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    assert all(row.taken == row.size * row.copies <= 3 * row.size for row in rows)
