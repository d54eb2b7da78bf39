"""JSON Lines sinks for DataFrames whose ``line`` column holds one serialized object per row."""

import posixpath
import sys
import uuid
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    struct,
)

from rxlists.sources.task_folder import TaskFolder

# Pickle the file writer by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Spark pads part file numbers to five digits, so name order matches numeric order up to this limit.
MAX_ORDERED_FILES = 100_000


def write_jsonl(
    lines_df: DataFrame, path: str, single_file_order: Sequence[str] = ()
) -> int:
    """Overwrite the folder at ``path``, even if the input is empty, and return the line count.

    Lines are written in parallel by default. If ``single_file_order`` is set, a single task
    writes one file sorted by those columns.
    """
    if single_file_order:
        lines_df = lines_df.repartition(1).sortWithinPartitions(*single_file_order)
    observation = Observation()
    observed_df = lines_df.select("line").observe(
        observation, count("line").alias("n_rows")
    )
    observed_df.write.mode("overwrite").option("maxRecordsPerFile", 0).text(path)
    return observation.get["n_rows"]


def write_ordered_jsonl(lines_df: DataFrame, path: str, order_by: Sequence[str]) -> int:
    """Like ``write_jsonl``, but globally sorted by ``order_by`` when read in file name order."""
    n_partitions = int(lines_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_limit = [MAX_ORDERED_FILES] if n_partitions > MAX_ORDERED_FILES else []
    partitioned_df = lines_df.repartitionByRange(*partition_limit, *order_by)
    return write_jsonl(partitioned_df.sortWithinPartitions(*order_by), path)


def read_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON Lines file or folder as ``line`` and ``place``, a sort key for storage order."""
    in_split = monotonically_increasing_id().alias("in_split")
    sort_key = struct("_metadata.file_name", "_metadata.file_block_start", in_split)
    return spark.read.text(path).select(
        col("value").alias("line"), sort_key.alias("place")
    )


def replace_jsonl_files(lines_df: DataFrame, folder: TaskFolder) -> int:
    """Overwrite only the given files in ``folder`` and return the number of files written.

    ``lines_df`` has the columns ``file`` (relative path), ``row_idx`` (order within the file) and
    ``line``. A file whose only line is null is written empty. Each file is written by a single
    task, so its size should be bounded, e.g. the rows of one worksheet.

    Spark's dynamic partition overwrite doesn't fit here: it can't empty a partition, it deletes
    the old data before the new is in place, and it commits partitions one by one. Instead, each
    task writes a temporary file next to the target and renames it, so readers see either the old
    file or the new one, and task retries are idempotent.
    """

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        create_folder = cache(folder.files.create_dir)
        n_files = 0
        for relative_path, chunks in groupby(_iter_file_chunks(batches), itemgetter(0)):
            parent = posixpath.dirname(folder.root + relative_path)
            temp_path = f"{parent}/.{uuid.uuid4().hex}.draft"
            create_folder(parent)
            with folder.files.open_output_stream(temp_path) as stream:
                for _, chunk in chunks:
                    stream.write(chunk)
            folder.files.move(temp_path, folder.root + relative_path)
            n_files += 1
        yield pa.record_batch({"n_files": [n_files]})

    text = coalesce(concat("line", lit("\n")), lit("")).cast("binary").alias("text")
    sorted_df = (
        lines_df.repartition("file")
        .sortWithinPartitions("file", "row_idx")
        .select("file", text)
    )
    task_counts = sorted_df.mapInArrow(write_files, "n_files bigint").collect()
    return sum(row.n_files for row in task_counts)


def _iter_file_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Buffer]]:
    """Yield ``(file, bytes)`` per file and batch, concatenating in Arrow instead of row by row."""
    for batch in batches:
        runs = pc.run_end_encode(batch["file"])
        lines_by_file = pa.ListArray.from_arrays(
            np.append(0, runs.run_ends), batch["text"]
        )
        chunks = pc.binary_join(lines_by_file, pa.scalar(b"", batch["text"].type))
        yield from zip(runs.values.to_pylist(), (chunk.as_buffer() for chunk in chunks))
