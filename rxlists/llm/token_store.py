"""Store a corpus as a single token id stream in Re-Pair compressed shards with random access.

A store is a directory of two Parquet tables, so Spark's output committer makes task retries safe:

``shards``
    One row per shard of consecutive documents: its ``part``, its ``offset`` in that partition,
    ``n_tokens``, ``first_doc_id`` and ``last_doc_id``, its ``doc_ids`` with their ``doc_offsets``,
    and the four arrays of its ``grammar.Grammar``.
``parts``
    One row per write task, with its offset in the stream as ``part_start``. It is written last.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    xxhash64,
)

from rxlists.llm.batches import to_binary_array, balanced_ranges, slice_batches_by_size
from rxlists.llm.grammar import Grammar, compress
from rxlists.llm.shipping import broadcast_model
from rxlists.llm.tables import select_texts
from rxlists.llm.text_encoder import TextEncoder
from rxlists.sources.tables import write_table

# Target tokens per shard (one grammar each). Larger shards compress slightly better, but slower.
SHARD_TOKENS = 2**19

_BYTES_PER_SLICE = 6 * 2**20

_PARTS_SCHEMA = "part int, part_start bigint"
_SHARDS_SCHEMA = """
    part int, offset bigint, n_tokens bigint, first_doc_id bigint, last_doc_id bigint,
    doc_ids array<bigint>, doc_offsets array<bigint>,
    alphabet binary, rules binary, rule_lengths binary, sequence binary"""


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Write each full text as token ids followed by ``eos_id``, in ascending ``doc_id`` order.

    A null or empty text is stored as just ``eos_id``. Null ids sort first. Rows with duplicate ids
    are all stored, ordered by text hash. Documents are never split across shards, so a very long
    one produces an oversized shard. Empty input produces an empty store.
    """
    encoder_bc = broadcast_model(documents.sparkSession, TextEncoder(tokenizer_path))

    def encode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_written = 0
        for batch in slice_batches_by_size(batches, _BYTES_PER_SLICE):
            ids, offsets = encoder_bc.value.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            offsets = offsets + np.arange(len(offsets))
            for start, stop in balanced_ranges(np.diff(offsets), shard_tokens):
                yield _build_shard(
                    batch[start:stop], ids, offsets[start : stop + 1], n_written
                )
            n_written += len(ids)

    # Including the source partition id lets duplicate rows spread across output partitions.
    sort_keys = ["doc_id", xxhash64("text"), "origin"]
    texts = select_texts(documents).withColumn("origin", spark_partition_id())
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    rows = sorted_texts.select("doc_id", "text", spark_partition_id().alias("part"))
    shards = write_table(
        rows.mapInArrow(encode_shards, _SHARDS_SCHEMA), f"{path}/shards"
    )

    # The unpartitioned window and later broadcast are safe: there is one row per shuffle partition.
    part_sizes = shards.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    part_start = F.sum("size").over(Window.orderBy("part")) - col("size")
    write_table(
        part_sizes.select("part", part_start.alias("part_start")), f"{path}/parts"
    )


def read_documents(
    spark: SparkSession, path: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Read each ``doc_id``, its ``start`` offset in the stream, and its ``ids``, including EOS.

    ``ids`` is a binary column of little-endian uint32 values. If ``between`` gives an inclusive
    ``doc_id`` range, only the shards and symbols covering those documents are decoded.
    """
    shards = _read_shards(spark, path)
    if between:
        first_id = col("first_doc_id")
        last_id = col("last_doc_id")
        shards = shards.filter(
            (last_id >= between[0]) & (first_id.isNull() | (first_id <= between[1]))
        )

    def decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches):
            doc_ids, start, stop = shard["doc_ids"], 0, len(shard["doc_ids"])
            if between:
                start = sum(doc_id is None or doc_id < between[0] for doc_id in doc_ids)
                stop = sum(doc_id is None or doc_id <= between[1] for doc_id in doc_ids)
            if start < stop:
                offsets = np.array(shard["doc_offsets"][start : stop + 1])
                ids = Grammar.from_bytes(shard).decode(offsets[0], offsets[-1])
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(doc_ids[start:stop], pa.int64()),
                        "start": shard["start"] + offsets[:-1],
                        "ids": to_binary_array(ids, offsets - offsets[0]),
                    }
                )

    return shards.mapInArrow(
        decode_documents, "doc_id bigint, start bigint, ids binary"
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read tokens in ``[start, stop)``, one row of ``start`` and ``ids`` per overlapping shard."""

    def decode_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches):
            slice_start = max(start, shard["start"])
            ids = Grammar.from_bytes(shard).decode(
                slice_start - shard["start"], stop - shard["start"]
            )
            yield pa.record_batch({"start": [slice_start], "ids": [ids.tobytes()]})

    shard_stop = col("start") + col("n_tokens")
    overlaps = greatest("start", lit(start)) < least(shard_stop, lit(stop))
    shards = (
        _read_shards(spark, path).filter(overlaps).select("start", *Grammar._fields)
    )
    return shards.mapInArrow(decode_range, "start bigint, ids binary")


def _build_shard(
    batch: pa.RecordBatch, ids: np.ndarray, offsets: np.ndarray, base_offset: int
) -> pa.RecordBatch:
    grammar = compress(ids[offsets[0] : offsets[-1]])
    return pa.record_batch(
        {
            "part": batch["part"][:1],
            "offset": [base_offset + offsets[0]],
            "n_tokens": [offsets[-1] - offsets[0]],
            "first_doc_id": batch["doc_id"][:1],
            "last_doc_id": batch["doc_id"][-1:],
            "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
            "doc_offsets": [offsets - offsets[0]],
            **{name: [data] for name, data in grammar.to_bytes().items()},
        }
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    shards = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards")
    parts = spark.read.schema(_PARTS_SCHEMA).parquet(f"{path}/parts")
    joined = shards.join(broadcast(parts), "part")
    return joined.withColumn("start", col("part_start") + col("offset"))


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for index in range(len(batch)):
            yield from batch.slice(index, 1).to_pylist()
