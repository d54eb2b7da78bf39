"""End-to-end tests, on synthetic data, that each stage processes the previous stage's output."""

from pyspark.sql.functions import length

import corpus_pipeline
from rxlists.llm.jobs import PIECE_VOCABULARY
from rxlists.llm.pieces import decode_pieces
from rxlists.llm.tables import get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    make_labelled_sentences,
    generate_text,
)


def make_corpus_df(spark, rows):
    return make_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def run_pipeline(spark, data_dir, rows, labels):
    make_corpus_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    labels = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    labels.write.parquet(f"{data_dir}/labels.parquet")
    return corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")


def test_each_stage_produces_expected_output(spark, tmp_path):
    sentences, labels = make_labelled_sentences()
    base_text = generate_text(1, 3000)
    near_duplicates = [
        (20, f"{base_text} dimwit", "web"),
        (21, f"{base_text} kim@example.org", "web"),
        (22, base_text, "web"),
    ]

    encoded = run_pipeline(
        spark, tmp_path, sentences + EDGE_CASE_ROWS + near_duplicates, labels
    )

    def read_stage(stage):
        return to_multiset(spark.read.parquet(f"{tmp_path}/out/{stage}"))

    non_toxic = [row for row, (_, toxic) in zip(sentences, labels) if not toxic]
    assert read_stage("toxicity") == to_multiset(
        make_corpus_df(spark, non_toxic + EDGE_CASE_ROWS + near_duplicates[1:])
    )
    deduplicated = non_toxic + [
        row for row in set(EDGE_CASE_ROWS) if row[0] not in (2, 3, 6)
    ]
    assert read_stage("simhash_near_dedup") == to_multiset(
        make_corpus_df(spark, [*deduplicated, near_duplicates[1]])
    )
    redacted = (21, f"{base_text} [EMAIL]", "web")
    assert read_stage("pii") == to_multiset(
        make_corpus_df(spark, [*deduplicated, redacted])
    )
    assert set(read_stage("mixing")) <= set(read_stage("pii"))
    mixed = to_multiset(
        (row[0], row[1] or "") for row in read_stage("mixing").elements()
    )
    assert mixed[redacted[:2]] == 3
    assert (
        to_multiset(decode_pieces(encoded, get_tokenizer_path(PIECE_VOCABULARY)))
        == mixed
    )


def test_empty_tables(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, [], []).isEmpty()
