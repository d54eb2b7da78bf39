"""Parquet state tables that jobs update across runs with atomic commits.

Plain Parquet supports neither safe overwrites during reads nor multi-table transactions. Each
commit therefore writes only its changed rows to a new folder, then adds a small manifest listing
the folders of every partition of every table. Readers use the latest manifest, so a job that fails
midway has no visible effect. Files are never deleted. A store supports one writer at a time.
"""

import json
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    max_by,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from rxlists.sources.files import Location
from rxlists.sources.tables import empty_table

MAX_PARTITIONS = 4096

# Number of write tasks per table partition, before adaptive execution coalesces or splits them.
WRITERS_PER_PARTITION = 8

# Once a partition has this many folders at the same compaction level, they are merged into one.
# This keeps write amplification logarithmic.
FOLDERS_PER_MERGE = 8

# Maximum number of key hashes to broadcast when filtering a read to the requested rows.
MAX_BROADCAST_KEYS = 1_000_000

# Maps each partition to its (folder, compaction level) pairs, oldest first.
FoldersByTable = dict[str, list[tuple[str, int]]]


@dataclass(frozen=True)
class StoredTable:
    """The definition of a table in a store.

    ``split_by`` is the SQL partitioning expression, usually an id range, that colocates rows which
    are read together. If ``key`` is set, rows are upserted by that key and ``split_by`` must be
    derived from it. Without a key, the table is append-only.
    """

    name: str
    schema: str
    split_by: str
    key: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).fieldNames()

    @property
    def part(self) -> Column:
        return pmod(expr(self.split_by), lit(MAX_PARTITIONS)).alias("part")


class Store:
    """The tables under one root folder, as of the last successful commit."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        names = Location(spark, f"{root}/manifests").children()
        generations = [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]
        self.generation = max(generations, default=0)
        self._tables: dict[str, FoldersByTable] = {}
        if self.generation:
            self._tables = json.loads(self._manifest(self.generation).read_text())

    def has(self, table: StoredTable) -> bool:
        """Return whether the table has ever been committed, even if empty."""
        return table.name in self._tables

    def read(self, table: StoredTable, near: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally pruned using the lookup keys in ``near``.

        Pruning is best-effort: the result includes every row that matches a row of ``near`` on all
        of that DataFrame's columns, but may include other rows too.
        """
        folders = self._tables.get(table.name, {})
        key_counts = {}
        if folders and near is not None:
            key_counts = {
                f"part={part}": n
                for part, n in near.groupBy(table.part).count().collect()
            }
            folders = {
                part: folders[part] for part in folders.keys() & key_counts.keys()
            }
        df = self._scan(table, folders)
        if folders and 0 < sum(key_counts.values()) <= MAX_BROADCAST_KEYS:
            key_hash = xxhash64(*near.columns)
            hashes_df = broadcast(near.select(key_hash.alias("_wanted")))
            df = df.join(hashes_df, key_hash == col("_wanted"), "left_semi")
        if any(len(part_folders) > 1 for part_folders in folders.values()):
            df = _deduplicate_by_key(df, table)
        return df.filter("NOT _removed").select(table.columns)

    def commit(
        self,
        changes: Mapping[StoredTable, DataFrame],
        removals: Mapping[StoredTable, DataFrame] | None = None,
        replacing: Collection[StoredTable] = (),
    ) -> None:
        """Atomically upsert or append the changed rows to all tables in ``changes``.

        For those tables, the keys in ``removals`` are deleted. Any that are also listed in
        ``replacing`` are fully overwritten.
        """
        generation = self.generation + 1
        tables = dict(self._tables)
        for table, df in changes.items():
            df = df.select(*table.columns, lit(False).alias("_removed"))
            if table in (removals or {}):
                tombstones_df = removals[table].select(
                    *table.key, lit(True).alias("_removed")
                )
                df = df.unionByName(tombstones_df, allowMissingColumns=True)
            folders = {} if table in replacing else dict(tables.get(table.name, {}))
            folder, partitions = self._write(
                table, df.withColumn("_generation", lit(generation))
            )
            folders |= {
                part: [*folders.get(part, []), (folder, 0)] for part in partitions
            }
            tables[table.name] = self._merge_folders(table, folders)
        self._manifest(generation).create_text(json.dumps(tables, sort_keys=True))
        self.generation, self._tables = generation, tables

    def _merge_folders(
        self, table: StoredTable, folders: FoldersByTable
    ) -> FoldersByTable:
        latest = {
            part: part_folders[-FOLDERS_PER_MERGE:]
            for part, part_folders in folders.items()
        }
        to_compact = {
            part: candidates
            for part, candidates in latest.items()
            if len(candidates) == FOLDERS_PER_MERGE
            and candidates[0][1] == candidates[-1][1]
        }
        if not to_compact:
            return folders
        folder, _ = self._write(
            table, _deduplicate_by_key(self._scan(table, to_compact), table)
        )
        compacted = {
            part: [*folders[part][:-FOLDERS_PER_MERGE], (folder, candidates[0][1] + 1)]
            for part, candidates in to_compact.items()
        }
        return self._merge_folders(table, folders | compacted)

    def _scan(self, table: StoredTable, folders: FoldersByTable) -> DataFrame:
        schema = f"{table.schema}, _removed boolean, _generation int"
        paths = [
            f"{self.root}/{name}/{part}"
            for part in folders
            for name, _ in folders[part]
        ]
        if not paths:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*sorted(paths))

    def _write(self, table: StoredTable, df: DataFrame) -> tuple[str, list[str]]:
        """Write ``df`` to a new folder and return the folder name and the partitions written."""
        folder = f"{table.name}/{self.generation + 1:09d}-{uuid.uuid4().hex}"
        salt = pmod(F.hash(*table.columns), WRITERS_PER_PARTITION).alias("writer")
        rebalanced_df = df.select("*", table.part, salt).hint(
            "rebalance", "part", "writer"
        )
        rebalanced_df.drop("writer").write.partitionBy("part").parquet(
            f"{self.root}/{folder}"
        )
        names = Location(self.spark, f"{self.root}/{folder}").children()
        return folder, [name for name in names if name.startswith("part=")]

    def _manifest(self, generation: int) -> Location:
        return Location(self.spark, f"{self.root}/manifests/{generation:09d}.json")


def _deduplicate_by_key(df: DataFrame, table: StoredTable) -> DataFrame:
    if not table.key:
        return df
    latest_row = max_by(struct(*df.columns), "_generation").alias("_row")
    return df.groupBy(*table.key).agg(latest_row).select("_row.*")


def open_store(spark: SparkSession, out_dir: str, name: str) -> Store:
    """Open the named store under ``out_dir``. Jobs using different stores can run concurrently."""
    return Store(spark, f"{out_dir}/state/{name}")
