"""Reports on captured pages and polling history."""

from pyspark.sql import DataFrame, SparkSession

from rxlists.operators.common.joins import salted_join
from rxlists.operators.tracking import history, versions
from rxlists.operators.tracking.links import extract_all_links, extract_first_links
from rxlists.sources.tables import read_table, read_tables, ensure_min_partitions
from rxlists.state import read_ledger


def workbook_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every workbook link on the captured pages, with its URL, version and visibility."""
    links = extract_all_links(_read_captures(spark, data_dir))
    return links.select(
        "capture_id", "link_pos", "source_id", "link_url", "version", "visible"
    )


def resolve_href(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every link on the captured pages to an absolute URL, regardless of file type."""
    links = extract_all_links(_read_captures(spark, data_dir), extension="")
    return links.select("capture_id", "link_pos", "href", "link_url")


def first_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the link selected for each poll, or a status explaining why the page has none."""
    return _read_links(spark, data_dir).selectExpr(
        "capture_id", "source_id", "link_status AS status", "link_url", "version"
    )


def link_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the versions observed on each source's page, whether or not they were downloaded."""
    return history.summarize_version_observations(_read_links(spark, data_dir))


def update_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each polling run: whether it succeeded, and which lists it updated."""
    polls = _load_replayed_polls(spark, data_dir).select(
        "run_id", "capture_id", "source_id", "status"
    )
    catalog = read_table(spark, data_dir, "source_catalog")
    tracked_polls = salted_join(polls, catalog, ["source_id"], spread_by=["capture_id"])
    return versions.summarize_polls(tracked_polls, by=["run_id"])


def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all polls in event-time order to rebuild each version's validity intervals."""
    return history.build_version_history(
        _load_replayed_polls(spark, data_dir, clock="observed_at")
    )


def source_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which a source's page had no usable link, and when each ended."""
    return history.find_outages(_read_links(spark, data_dir))


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each list was last confirmed current, and flag stale lists."""
    catalog, captures = read_tables(spark, data_dir, "source_catalog", "page_captures")
    return history.check_freshness(
        catalog, _load_replayed_polls(spark, data_dir), captures
    )


def _read_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_table(spark, data_dir, "page_captures"))


def _read_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_first_links(_read_captures(spark, data_dir))


def _load_replayed_polls(
    spark: SparkSession, data_dir: str, clock: str = "received_at"
) -> DataFrame:
    links = _read_links(spark, data_dir).drop("link_url")
    downloads = read_table(spark, data_dir, "downloads")
    return versions.replay_polls(links, read_ledger(spark, data_dir), downloads, clock)
