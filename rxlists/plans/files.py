"""Audit jobs for downloaded and stored files."""

from pyspark.sql import DataFrame, SparkSession

from rxlists.operators.tracking import audits
from rxlists.operators.tracking.links import extract_first_links
from rxlists.sources.tables import read_table, read_tables, ensure_min_partitions
from rxlists.state import open_state


def verify_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each downloaded file against the link that its poll expected."""
    downloads, captures, workbooks = read_tables(
        spark, data_dir, "downloads", "page_captures", "workbooks"
    )
    return audits.check_downloads(
        downloads, extract_first_links(ensure_min_partitions(captures)), workbooks
    )


def missed_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new content published under an unchanged file name, which name-based tracking misses."""
    downloads, captures, workbooks = read_tables(
        spark, data_dir, "downloads", "page_captures", "workbooks"
    )
    return audits.find_missed_updates(
        downloads, extract_first_links(ensure_min_partitions(captures)), workbooks
    )


def duplicate_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash the stored workbooks and map each duplicate to the earliest identical file."""
    return audits.group_duplicate_workbooks(read_table(spark, data_dir, "workbooks"))


def snapshot_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile catalog, ledger, snapshots and files to find missing lists and partial commits."""
    catalog, workbooks = read_tables(spark, data_dir, "source_catalog", "workbooks")
    state = open_state(spark, data_dir, out_dir)
    return audits.audit_snapshots(catalog, state.ledger(), state.snapshots(), workbooks)
