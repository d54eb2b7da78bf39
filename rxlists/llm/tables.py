"""Helpers for corpus tables, each a Parquet file or directory at ``<data_dir>/<name>.parquet``."""

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels`` or ``embeddings`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_texts(documents: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_columns``, replacing null texts with empty strings."""
    doc_id = col("doc_id").cast("bigint")
    text = coalesce("text", lit(""))
    return documents.select(doc_id.alias("doc_id"), text.alias("text"), *extra_columns)


def map_arrow_batches(
    documents: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    *named_columns: str | None,
) -> DataFrame:
    """Apply ``transform`` with ``mapInArrow``, preserving the schema.

    Only ``named_columns`` keep their names inside ``transform``. The rest get temporary positional
    names, because ``mapInArrow`` would misparse a name such as ``a.b``.
    """
    safe_names = [
        name if name in named_columns else f"_{index}"
        for index, name in enumerate(documents.columns)
    ]
    renamed = documents.toDF(*safe_names)
    return renamed.mapInArrow(transform, renamed.schema).toDF(*documents.columns)


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
