"""Refresh jobs: poll all tracked lists for new workbooks and commit the successful downloads."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from rxlists.operators.tracking import versions
from rxlists.operators.tracking.catalog import build_expected_lists, build_new_site_rows
from rxlists.sources.scratch import new_scratch_path
from rxlists.sources.tables import read_table, read_tables, write_table
from rxlists.state import TrackingState, open_state

log = logging.getLogger(__name__)


def run_refresh(
    spark: SparkSession, data_dir: str, out_dir: str
) -> tuple[DataFrame, TrackingState]:
    """Poll every source once; return the report and the state after the commit.

    The report and summary are written to ``<out_dir>/reports`` before the commit, so no update is
    committed unreported. If the run is interrupted, the next one reports the same updates again.
    """
    catalog, captures, downloads = read_tables(
        spark, data_dir, "source_catalog", "page_captures", "downloads"
    )
    state = open_state(spark, data_dir, out_dir)
    polls = versions.poll_sources(catalog, captures, state.ledger(), downloads)
    report = write_table(polls, f"{out_dir}/reports/refresh")
    totals = versions.summarize_polls(report, by=[], name_once=True)
    summary = write_table(totals, f"{out_dir}/reports/refresh_summary").first()
    if summary.updated == "true" or not state.is_stored:
        state.commit(report.filter("updated"))
    log.info("updated=%s", summary.updated)
    log.info("summary=%s", summary.summary)
    return report, state


def refresh_sources(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Poll every tracked list once, and commit those whose new workbook was downloaded.

    The ledger and snapshots are stored in ``<out_dir>/state/tracking``. A failing source keeps
    its state and doesn't block the others. The update flag and summary are logged and written to
    ``<out_dir>/reports/refresh_summary``, even if some sources failed.
    """
    report, _ = run_refresh(spark, data_dir, out_dir or new_scratch_path(spark))
    return report.select(
        "source_id", "status", "version", "last_version", "success", "updated"
    )


def version_ledger_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run a refresh and return the stored ledger, marking each row inserted, replaced or kept."""
    out_dir = out_dir or new_scratch_path(spark)
    previous_ledger = open_state(spark, data_dir, out_dir).ledger()
    report, state = run_refresh(spark, data_dir, out_dir)
    action = (
        when(col("existed").isNull(), "inserted")
        .when(col("updated"), "replaced")
        .otherwise("kept")
    )
    return (
        state.ledger()
        .join(
            previous_ledger.selectExpr("source_id", "true AS existed"),
            "source_id",
            "left",
        )
        .join(report.select("source_id", "updated"), "source_id", "left")
        .select("source_id", "version", action.alias("action"))
    )


def raw_snapshot_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run a refresh and return each source's stored snapshot and whether this run published it."""
    report, state = run_refresh(spark, data_dir, out_dir or new_scratch_path(spark))
    tracked_sources = report.selectExpr("source_id", "raw_name", "updated AS published")
    snapshots = (
        state.snapshots()
        .join(tracked_sources, "source_id", "left")
        .fillna(False, "published")
    )
    return snapshots.select("source_id", "raw_name", "version", "file_id", "published")


def detect_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the sources to fetch: those whose linked file differs from the recorded version."""
    catalog, captures = read_tables(spark, data_dir, "source_catalog", "page_captures")
    ledger = open_state(spark, data_dir, out_dir).ledger()
    return versions.find_changed_sources(catalog, captures, ledger)


def run_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Dry-run a refresh and report, per site, the outcome and what would be fetched."""
    catalog, captures, downloads = read_tables(
        spark, data_dir, "source_catalog", "page_captures", "downloads"
    )
    ledger = open_state(spark, data_dir, out_dir).ledger()
    polls = versions.poll_sources(catalog, captures, ledger, downloads)
    return versions.summarize_polls(polls, ["site_id"]).withColumnRenamed(
        "n_captures", "n_sources"
    )


def version_ledger_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the version that each tracked source's next poll will be compared with."""
    sources = read_table(spark, data_dir, "source_catalog").select("source_id")
    return versions.with_last_version(
        sources, open_state(spark, data_dir, out_dir).ledger()
    )


def source_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each source's page URL and storage paths from the catalog."""
    return versions.locate_sources(read_table(spark, data_dir, "source_catalog"))


def standard_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    new_site_url: str | None = None,
) -> DataFrame:
    """Return the five standard lists for every site, using default URLs for untracked lists.

    If ``new_site_url`` is set, the catalog rows for a site at that base URL are also written to
    ``<out_dir>/new_sources``, ready to be added to the catalog.
    """
    catalog = read_table(spark, data_dir, "source_catalog")
    if new_site_url:
        out_dir = out_dir or new_scratch_path(spark)
        write_table(
            build_new_site_rows(catalog, new_site_url), f"{out_dir}/new_sources"
        )
    return build_expected_lists(catalog)
