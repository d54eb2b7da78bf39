"""Corpus pipeline from raw documents to token IDs: filter, deduplicate, redact, mix and encode.

Each stage is materialized as Parquet before the next one reads it, so losing an executor only
reruns that executor's tasks. All stages except the last preserve their input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from rxlists.llm.jobs import MIXTURE, PIECE_VOCABULARY, train_toxicity_model
from rxlists.llm.mixing import mix_sources
from rxlists.llm.pieces import encode_pieces
from rxlists.llm.pii import redact_pii
from rxlists.llm.simhash import drop_near_duplicates
from rxlists.llm.tables import read_corpus_table, get_tokenizer_path
from rxlists.llm.toxicity import drop_toxic
from rxlists.session import build_session
from rxlists.sources.scratch import new_scratch_path
from rxlists.sources.tables import ensure_min_partitions, write_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows using a model trained on ``sf_dir`` labels. Null and empty texts are kept."""
    return drop_toxic(ensure_min_partitions(docs), train_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID row of each SimHash group. Texts without words form a single group."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and recompute ``n_chars`` for modified texts. No rows are dropped."""
    return redact_pii(docs, length_column="n_chars")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, towards its target share of words."""
    return mix_sources(docs, MIXTURE)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as sampled SentencePiece IDs. Null and empty texts yield an empty list."""
    return encode_pieces(docs, get_tokenizer_path(PIECE_VOCABULARY))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii", redact),
    ("mixing", mix),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Stage outputs are written under ``out_dir``, or the session's checkpoint directory by default.
    """
    out_dir = out_dir or new_scratch_path(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        docs = write_table(stage_fn(spark, docs, sf_dir), f"{out_dir}/{stage_name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="folder of the documents and labels"
    )
    parser.add_argument("--out", required=True, help="folder of the stages' tables")
    folders = parser.parse_args()
    run(build_session(), folders.data, folders.out)
