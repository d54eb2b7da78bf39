"""Version history, outages and freshness per source, derived from the full poll history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    make_dt_interval,
    struct,
    when,
)

from rxlists.operators.common.ordered import scan_in_order
from rxlists.operators.tracking.versions import is_success, is_update


def build_version_history(polls: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, one row per update, from polls replayed by ``observed_at``.

    A version that reappears gets a new row. The current version has a null ``valid_to``.
    """
    updates = polls.filter(is_update()).select(
        "source_id",
        "capture_id",
        "version",
        col("last_version").alias("previous_version"),
        "file_id",
        col("observed_at").alias("valid_from"),
    )
    numbered = scan_in_order(
        updates,
        keys=["source_id"],
        order=["valid_from", "capture_id"],
        following={"valid_to": col("valid_from")},
        position="seq",
    )
    return numbered.select(
        "source_id", col("seq").cast("int"), *updates.columns[1:], "valid_to"
    )


def find_outages(links: DataFrame) -> DataFrame:
    """Return one row per run of consecutive captures without a usable link.

    Failed captures are grouped by the next successful capture, which is null for an ongoing outage.
    """
    order = ["observed_at", "capture_id"]
    has_usable_link = col("link_status") == "found"
    captures = scan_in_order(
        links.select("source_id", *order, "link_status"),
        keys=["source_id"],
        order=order,
        following={"recovery": when(has_usable_link, struct(*order))},
    )
    outages = (
        captures.filter(~has_usable_link)
        .groupBy("source_id", "recovery")
        .agg(
            F.min(struct(*order, "link_status")).alias("start"),
            F.max("observed_at").alias("last_bad_at"),
            count("*").alias("n_captures"),
        )
    )
    return outages.selectExpr(
        "source_id",
        "start.capture_id AS first_capture_id",
        "start.observed_at AS started_at",
        "start.link_status AS first_status",
        "last_bad_at",
        "n_captures",
        "recovery.observed_at AS recovered_at",
    )


def check_freshness(
    catalog: DataFrame, polls: DataFrame, captures: DataFrame, max_age_days: int = 7
) -> DataFrame:
    """Return each tracked list's last successful poll time and whether the list is stale.

    Age is measured against the latest timestamp in ``captures``, so the result doesn't depend on
    when the job runs.
    """
    poll_stats = polls.groupBy("source_id").agg(
        count("*").alias("n_captures"),
        count_if(is_update()).alias("n_updates"),
        count_if(~is_success()).alias("n_failures"),
        F.max(when(is_update(), col("observed_at"))).alias("last_update_at"),
        F.max(when(is_success(), col("observed_at"))).alias("last_success_at"),
    )
    age = captures.agg(F.max("observed_at")).scalar() - col("last_success_at")
    is_stale = coalesce(age > make_dt_interval(lit(max_age_days)), lit(True))
    tracked_sources = catalog.select("source_id").join(poll_stats, "source_id", "left")
    return tracked_sources.fillna(0).withColumn("stale", is_stale)


def summarize_version_observations(links: DataFrame) -> DataFrame:
    """Return the capture count and first and last observation times per source and version."""
    return (
        links.filter("link_status = 'found'")
        .groupBy("source_id", "version")
        .agg(
            count("*").alias("n_captures"),
            F.min("observed_at").alias("first_seen"),
            F.max("observed_at").alias("last_seen"),
        )
    )
