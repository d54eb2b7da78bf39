"""Change feed and archival jobs for superseded workbooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, length, lit, size, when

from rxlists.functions.cells import is_filled
from rxlists.operators.common.joins import join_by_id
from rxlists.operators.sheets import changes, current
from rxlists.operators.tracking.retention import classify_workbooks
from rxlists.operators.tracking.versions import poll_sources
from rxlists.plans.refresh import run_refresh
from rxlists.sources.scratch import materialize, new_scratch_path, stage_as_parquet
from rxlists.sources.store import Store, StoredTable, open_store
from rxlists.sources.tables import (
    SCHEMAS,
    read_specs,
    read_table,
    read_tables,
    ensure_min_partitions,
    write_table,
)
from rxlists.sources.workbooks import decode_workbooks
from rxlists.state import open_state

ARCHIVE_STORE = "archive"

_FILE_PARTITION_EXPR = "file_id div 100000"
ARCHIVED_ROWS = StoredTable(
    "sheet_rows", f"{SCHEMAS['sheet_rows']}, file_id bigint", _FILE_PARTITION_EXPR
)
QUARANTINED_WORKBOOKS = StoredTable(
    "quarantine", f"{SCHEMAS['workbooks']}, error string", _FILE_PARTITION_EXPR
)
REMAINING_WORKBOOKS = StoredTable(
    "workbooks", SCHEMAS["workbooks"], _FILE_PARTITION_EXPR
)
MOVED_WORKBOOKS = StoredTable(
    "moved", "file_id bigint, action string, n_bytes bigint", _FILE_PARTITION_EXPR
)


def refresh_change_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the cleaned rows the next refresh will add to or remove from each source's datasets.

    Run this before the refresh; it commits nothing. Changes are partitioned by dataset and written
    to ``<out_dir>/changes/<generation>``, using the generation that the refresh will commit, so a
    rerun overwrites them. Missing and rejected new workbooks are listed with the reason in
    ``<out_dir>/reports/change_feed``.
    """
    out_dir = out_dir or new_scratch_path(spark)
    catalog, captures, downloads, workbooks = read_tables(
        spark, data_dir, "source_catalog", "page_captures", "downloads", "workbooks"
    )
    specs = read_specs(spark, data_dir)
    state = open_state(spark, data_dir, out_dir)
    polls = poll_sources(catalog, captures, state.ledger(), downloads)
    updates = materialize(
        polls.filter("updated").select("source_id", "raw_name", "file_id")
    )

    def get_inputs(snapshots: DataFrame, is_new: bool) -> DataFrame:
        snapshot_inputs = current.find_inputs(
            updates.drop("file_id"), snapshots, workbooks, specs
        )
        return snapshot_inputs.withColumn("is_new", lit(is_new))

    old_inputs = get_inputs(state.snapshots(), False)
    new_inputs = get_inputs(updates.drop("raw_name"), True)
    inputs = materialize(old_inputs.unionByName(new_inputs))
    cleaned_lines = current.clean_to_lines(
        current.build_input_grid(inputs, ensure_min_partitions(workbooks), specs)
    )
    pairs = materialize(changes.pair_workbooks(inputs, cleaned_lines))
    failures = pairs.filter("status != 'written'").drop("old_file_id")
    write_table(failures, f"{out_dir}/reports/change_feed")
    path = f"{out_dir}/changes/{state.generation + 1:09d}"
    return write_table(
        changes.find_changed_lines(pairs, cleaned_lines), path, "dataset"
    )


def archive_superseded_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run a refresh, then archive superseded workbooks as cell grids.

    A single commit to ``<out_dir>/state/archive`` appends their rows, quarantines unreadable
    workbooks with their raw content, and replaces the stored set with the current and retained
    workbooks. An interrupted run therefore loses no data, and reruns are idempotent. The input
    tables are not modified. ``clean_dataset`` and ``jsonl_sink`` include this archive when they
    are given the same ``out_dir``.

    Returns each workbook's ``action``, plus row, cell and byte counts for archived workbooks.
    """
    out_dir = out_dir or new_scratch_path(spark)
    workbooks = read_table(spark, data_dir, "workbooks")
    _, state = run_refresh(spark, data_dir, out_dir)
    retention_statuses = materialize(classify_workbooks(workbooks, state.snapshots()))
    store = open_store(spark, out_dir, ARCHIVE_STORE)
    _archive_superseded(workbooks, retention_statuses, store)

    superseded_ids = retention_statuses.filter("standing = 'superseded'").select(
        "file_id"
    )
    rows_by_file = store.read(ARCHIVED_ROWS, near=superseded_ids).groupBy("file_id")
    counts = rows_by_file.agg(
        count("*").alias("n_rows"),
        F.sum(size(F.filter("cells", is_filled))).alias("n_cells"),
    )
    moved_workbooks = store.read(MOVED_WORKBOOKS).join(counts, "file_id", "left")
    action = expr("IF(standing = 'superseded', action, standing)")
    return (
        retention_statuses.join(moved_workbooks, "file_id", "left")
        .withColumn("action", action)
        .selectExpr(
            "file_id",
            "source_id",
            "action",
            "IF(action = 'archived', zeroifnull(n_rows), NULL) AS n_rows",
            "IF(action = 'archived', zeroifnull(n_cells), NULL) AS n_cells",
            "IF(action = 'archived', n_bytes, 0) AS bytes_freed",
        )
    )


def _archive_superseded(
    workbooks: DataFrame, retention_statuses: DataFrame, store: Store
) -> None:
    superseded_ids = retention_statuses.filter("standing = 'superseded'").select(
        "file_id"
    )
    pending_ids = superseded_ids.join(
        store.read(MOVED_WORKBOOKS, near=superseded_ids), "file_id", "left_anti"
    )
    pending_workbooks = join_by_id(
        ensure_min_partitions(workbooks), pending_ids, "file_id"
    ).selectExpr("file_id", "source_id", "modified_at AS fetched_at", "content")
    n_bytes = length("content").cast("bigint")
    decoded = stage_as_parquet(
        decode_workbooks(pending_workbooks.withColumn("n_bytes", n_bytes))
    )
    action = when(col("error").isNull(), "archived").otherwise("quarantined")
    decode_errors = decoded.filter("error IS NOT NULL").select("file_id", "error")
    retained_ids = retention_statuses.filter("standing != 'superseded'").select(
        "file_id"
    )
    store.commit(
        {
            ARCHIVED_ROWS: decoded.filter(size("cells") > 0),
            MOVED_WORKBOOKS: decoded.filter("sheet IS NULL").withColumn(
                "action", action
            ),
            QUARANTINED_WORKBOOKS: join_by_id(workbooks, decode_errors, "file_id"),
            REMAINING_WORKBOOKS: join_by_id(workbooks, retained_ids, "file_id"),
        },
        replacing=[REMAINING_WORKBOOKS],
    )
