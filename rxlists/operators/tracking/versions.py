"""Detect version changes in source lists and check whether the new workbook was downloaded.

A list's version is the file name in its link. The ledger holds each source's last committed
version, and a snapshot points to its current workbook. A poll ends in one of these statuses:

=========== ===========================================================
error       there is no capture, or the fetch failed
no_link     the page has no workbook link
link_hidden the page's first workbook link is hidden
unchanged   the version exactly matches the one in the ledger
updated     the version is new, and a file of that name was downloaded
failed      the version is new but its file is missing; retried next time
=========== ===========================================================
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    flatten,
    format_string,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from rxlists.functions.text import strip
from rxlists.operators.common.ordered import scan_in_order
from rxlists.operators.tracking.links import extract_latest_links

# Folder and file names, relative to a site's folder.
RAW_FOLDER = "ham_veriler/"
LEDGER_FILE = "last_known_file_%s.txt"

# Run summary messages.
DOWNLOADED_PREFIX = "İndirilenler: "
NO_UPDATES_MESSAGE = "Yeni dosya bulunamadı."


def locate_sources(catalog: DataFrame) -> DataFrame:
    """Return each source's page URL and its storage paths relative to the site folder."""
    return catalog.select(
        "source_id",
        "site_id",
        concat("base_url", "page_path").alias("page_url"),
        concat(lit(RAW_FOLDER), "raw_name").alias("raw_path"),
        format_string(RAW_FOLDER + LEDGER_FILE, "source_name").alias("ledger_path"),
    )


def normalize_ledger(ledger: DataFrame) -> DataFrame:
    """Trim the versions in a ledger written by other tools, replacing nulls with ''."""
    return ledger.select(
        "source_id", coalesce(strip("version"), lit("")).alias("version")
    )


def with_last_version(sources: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add each source's ``last_version`` from the ledger; '' if it was never fetched."""
    last_versions = ledger.select("source_id", col("version").alias("last_version"))
    return sources.join(last_versions, "source_id", "left").fillna("", "last_version")


def with_downloaded_file(links: DataFrame, downloads: DataFrame) -> DataFrame:
    """Add the ``file_id`` of the capture's latest download whose name equals its version, if any."""
    latest_downloads = downloads.groupBy(
        "capture_id", col("file_name").alias("version")
    ).agg(max_by("file_id", "download_id").alias("file_id"))
    return links.join(latest_downloads, ["capture_id", "version"], "left")


def find_changed_sources(
    catalog: DataFrame, captures: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return the tracked sources whose latest captured version differs from the ledger."""
    tracked_links = extract_latest_links(captures).join(
        catalog, "source_id", "left_semi"
    )
    return (
        with_last_version(tracked_links, ledger)
        .filter("version != last_version")
        .select("source_id", "capture_id", "link_url", "version", "last_version")
        .withColumn("first_load", col("last_version") == "")
    )


def poll_sources(
    catalog: DataFrame, captures: DataFrame, ledger: DataFrame, downloads: DataFrame
) -> DataFrame:
    """Poll each tracked source using its latest capture. Failures set a status and do not raise."""
    latest_links = with_downloaded_file(extract_latest_links(captures), downloads)
    sources = with_last_version(catalog.join(latest_links, "source_id", "left"), ledger)
    return sources.withColumn("status", _build_poll_status()).select(
        "source_id",
        "site_id",
        "source_name",
        "ordinal",
        "raw_name",
        "status",
        "version",
        "last_version",
        "file_id",
        is_success().alias("success"),
        is_update().alias("updated"),
    )


def replay_polls(
    links: DataFrame,
    ledger: DataFrame,
    downloads: DataFrame,
    time_col: str = "received_at",
) -> DataFrame:
    """Assign each ``extract_first_links`` row a status, as if polled sequentially by ``time_col``.

    No loop is needed: after any poll whose file was downloaded, the committed version equals that
    poll's version, whether it was just committed or already matched. The current version is
    therefore that of the most recent earlier poll with a download, with the ledger entry as the
    initial value.
    """
    polls = with_downloaded_file(links, downloads).withColumn(
        "committed", when(col("file_id").isNotNull(), col("version"))
    )
    initial_versions = ledger.select("source_id", col("version").alias("committed"))
    replayed = scan_in_order(
        polls.unionByName(initial_versions, allowMissingColumns=True),
        keys=["source_id"],
        order=[time_col, "capture_id"],
        previous={"last_version": col("committed")},
    )
    return (
        replayed.filter(col("capture_id").isNotNull())
        .fillna("", "last_version")
        .withColumn("status", _build_poll_status())
        .drop("committed")
    )


def summarize_polls(
    polls: DataFrame, by: list[str], name_once: bool = False
) -> DataFrame:
    """Aggregate polls by group: whether all succeeded, whether any list changed, and which did.

    ``summary`` contains the list name of every updated poll, in catalog order. ``name_once``
    deduplicates the names, which keeps the summary short for a run over many sites.
    """
    list_counts = polls.groupBy(
        *by, "source_name", *([] if name_once else ["ordinal"])
    ).agg(
        F.min("ordinal").alias("place"),
        count("*").alias("n_captures"),
        count_if(~is_success()).alias("n_failed"),
        count_if(is_update()).alias("n_updated"),
    )
    n_repeats = lit(1) if name_once else col("n_updated").cast("int")
    summary_entry = struct(
        "place", array_repeat("source_name", n_repeats).alias("names")
    )
    totals = list_counts.groupBy(*by).agg(
        zeroifnull(F.sum("n_captures")).alias("n_captures"),
        zeroifnull(F.sum("n_failed")).alias("n_failed"),
        sort_array(collect_list(when(col("n_updated") > 0, summary_entry))).alias(
            "mentions"
        ),
    )
    has_updates = size("mentions") > 0
    updated_names = array_join(flatten("mentions.names"), ", ")
    return totals.select(
        *by,
        "n_captures",
        "n_failed",
        (col("n_failed") == 0).alias("success"),
        (col("n_failed") > 0).cast("int").alias("exit_code"),
        has_updates.cast("string").alias("updated"),
        when(has_updates, concat(lit(DOWNLOADED_PREFIX), updated_names))
        .otherwise(NO_UPDATES_MESSAGE)
        .alias("summary"),
    )


def is_success() -> Column:
    """Return a predicate for successful polls, whether unchanged or updated."""
    return col("status").isin("unchanged", "updated")


def is_update() -> Column:
    """Return a predicate for polls that commit a new version."""
    return col("status") == "updated"


def _build_poll_status() -> Column:
    link_status = coalesce("link_status", lit("error"))
    return (
        when(link_status != "found", link_status)
        .when(col("version") == col("last_version"), "unchanged")
        .when(col("file_id").isNotNull(), "updated")
        .otherwise("failed")
    )
