"""Tracking state persisted between runs: each source's latest version and current workbook."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from rxlists.operators.tracking.versions import normalize_ledger
from rxlists.sources.scratch import new_scratch_path
from rxlists.sources.store import Store, StoredTable, open_store
from rxlists.sources.tables import SCHEMAS, read_table

TRACKING_STORE = "tracking"
SNAPSHOTS, LEDGER = (
    StoredTable(
        name, SCHEMAS[name], split_by="source_id div 1000000", key=("source_id",)
    )
    for name in ("raw_snapshots", "version_ledger")
)


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the initial ledger, before any capture in ``data_dir`` is applied."""
    return normalize_ledger(read_table(spark, data_dir, LEDGER.name))


class TrackingState:
    """The version ledger and workbook snapshots, backed by a store.

    Before the first commit, reads fall back to the tables of the same names in ``data_dir``, or
    return no rows if those are missing. The input tables are never modified.
    """

    def __init__(self, store: Store, data_dir: str) -> None:
        self._store = store
        self._data_dir = data_dir

    @property
    def is_stored(self) -> bool:
        """Whether the state has been committed at least once."""
        return self._store.has(LEDGER)

    @property
    def generation(self) -> int:
        """The number of commits so far."""
        return self._store.generation

    def ledger(self, near: DataFrame | None = None) -> DataFrame:
        """Return the last committed version per source, for at least the source ids in ``near``."""
        if self.is_stored:
            return self._store.read(LEDGER, near)
        return read_ledger(self._store.spark, self._data_dir)

    def snapshots(self) -> DataFrame:
        """Return the current workbook for each source."""
        if self.is_stored:
            return self._store.read(SNAPSHOTS)
        return read_table(self._store.spark, self._data_dir, SNAPSHOTS.name)

    def commit(
        self,
        updates: DataFrame,
        extra_changes: Mapping[StoredTable, DataFrame] | None = None,
        replacing: Collection[StoredTable] = (),
    ) -> None:
        """Upsert each update's ``file_id`` into the snapshots and its ``version`` into the ledger.

        The commit is atomic, so the ledger never references a version whose workbook is missing.
        Other sources are unchanged, so a source keeps its previous workbook if a download fails.
        """
        changes = {
            table: updates.select(table.columns) for table in (SNAPSHOTS, LEDGER)
        }
        if not self.is_stored:
            for table, initial_rows in (
                (SNAPSHOTS, self.snapshots()),
                (LEDGER, self.ledger()),
            ):
                unchanged_rows = initial_rows.join(updates, "source_id", "left_anti")
                changes[table] = changes[table].unionByName(unchanged_rows)
        self._store.commit({**changes, **(extra_changes or {})}, replacing=replacing)


def open_state(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> TrackingState:
    """Open the state persisted in ``out_dir``, or the initial state if no directory is given."""
    store = open_store(spark, out_dir or new_scratch_path(spark), TRACKING_STORE)
    return TrackingState(store, data_dir)
