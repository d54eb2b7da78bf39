"""Recursively list and read workbooks on the executors, without collecting paths to the driver."""

import math
import re
from collections.abc import Collection, Iterator
from functools import reduce

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlists.sources.scratch import stage_as_parquet
from rxlists.sources.task_folder import StorageOptions, TaskFolder, open_folder

# Target number of workbook bytes per task and per Arrow output batch.
BYTES_PER_TASK = 32 << 20
BYTES_PER_BATCH = 8 << 20

_ENTRY_TYPE = pa.struct(
    {"path": pa.string(), "raw_name": pa.string(), "size": pa.int64()}
)


def read_workbook_folder(
    spark: SparkSession,
    path: str,
    names: Collection[str] | None = None,
    storage_options: StorageOptions | None = None,
) -> DataFrame:
    """Recursively read all ``.xlsx`` files in a folder, or only the files matching ``names``.

    The output columns are ``path`` (relative to the folder), ``raw_name`` (the file name) and
    ``content``. The extension is case-insensitive. Empty files and names starting with ``_`` or
    ``.`` are included. If two files in a folder match one of ``names``, the exact match is used.
    """
    folder = open_folder(spark, path, storage_options)
    files_by_depth = []
    subfolders_df = spark.sql("SELECT '' AS path")
    parallelism = spark.sparkContext.defaultParallelism
    while n_subfolders := subfolders_df.count():
        entries_df = stage_as_parquet(
            _list_entries(
                subfolders_df.repartition(min(n_subfolders, parallelism)), folder, names
            )
        )
        files_by_depth.append(entries_df.filter("raw_name IS NOT NULL"))
        subfolders_df = entries_df.filter("raw_name IS NULL").select("path")
    files_df = reduce(DataFrame.unionByName, files_by_depth)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, n_bytes = [], 0
            for end_idx, relative_path in enumerate(batch["path"].to_pylist(), 1):
                with folder.files.open_input_file(
                    folder.root + relative_path
                ) as stream:
                    contents.append(stream.read())
                n_bytes += len(contents[-1])
                if n_bytes >= BYTES_PER_BATCH or end_idx == len(batch):
                    batch_slice = batch[end_idx - len(contents) : end_idx]
                    yield batch_slice.append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, n_bytes = [], 0

    n_tasks = math.ceil((files_df.agg(F.sum("size")).first()[0] or 0) / BYTES_PER_TASK)
    partitioned_df = files_df.drop("size").repartition(
        max(n_tasks, parallelism), "path"
    )
    return partitioned_df.mapInArrow(
        read_files, "path string, raw_name string, content binary"
    )


def _list_entries(
    subfolders_df: DataFrame, folder: TaskFolder, names: Collection[str] | None
) -> DataFrame:
    """List the matching files and child folders (null ``raw_name``) directly in each subfolder."""

    def normalize_extension(name: str) -> str:
        return re.sub(r"(?ai)\.xlsx\Z", ".xlsx", name)

    name_lookup = {normalize_extension(name): name for name in names or ()}

    def resolve_raw_name(name: str) -> str | None:
        if names is None:
            return name if normalize_extension(name).endswith(".xlsx") else None
        return name if name in names else name_lookup.get(normalize_extension(name))

    def list_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            entries = folder.files.get_file_info(FileSelector(folder.root + path))
            child_folders, files = [], {}
            for entry in sorted(entries, key=lambda entry: entry.base_name):
                name = resolve_raw_name(entry.base_name)
                if entry.type == FileType.Directory:
                    child_folders.append((f"{path}{entry.base_name}/", None, None))
                elif (
                    name
                    and entry.is_file
                    and (name == entry.base_name or name not in files)
                ):
                    files[name] = path + entry.base_name, name, entry.size
            yield pa.RecordBatch.from_struct_array(
                pa.array([*child_folders, *files.values()], _ENTRY_TYPE)
            )

    return subfolders_df.mapInArrow(
        list_contents, "path string, raw_name string, size bigint"
    )
