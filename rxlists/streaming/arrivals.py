"""Match the stream of polls to the stream of downloads.

A stream-stream outer join would need a watermark, which drops captures that arrive days late and
delays results for the most recent ones. The streams are joined through stored tables instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rxlists.operators.common.joins import salted_join
from rxlists.operators.common.ordered import first_row_per_group
from rxlists.operators.tracking.links import parse_first_link
from rxlists.sources.scratch import materialize, new_scratch_path
from rxlists.sources.store import Store, StoredTable
from rxlists.sources.tables import stream_table
from rxlists.streaming.folding import Pace, run_micro_batches

# Maximum delay between a poll and its matching download.
WAIT_SECONDS = 60

ARRIVALS = StoredTable(
    "arrivals",
    """capture_id bigint, version string, observed_at timestamp_ntz, arrived boolean,
    download_id bigint, landed_at timestamp_ntz""",
    split_by="capture_id div 1000000",
    key=("capture_id",),
)
UNMATCHED_DOWNLOADS = StoredTable(
    "unclaimed_downloads",
    "capture_id bigint, version string, download_id bigint, landed_at timestamp_ntz",
    split_by=ARRIVALS.split_by,
    key=("capture_id", "download_id"),
)

_POLL_COLUMNS = ["capture_id", "version", "observed_at"]


def stream_arrival_match(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """For each poll that found a link, report its first download within ``WAIT_SECONDS``."""
    captures = stream_table(spark, data_dir, "page_captures", pace.files_per_batch)
    downloads = stream_table(spark, data_dir, "downloads", pace.files_per_batch)
    polls = (
        parse_first_link(captures).filter("link_status = 'found'").select(_POLL_COLUMNS)
    )
    download_events = downloads.filter("capture_id IS NOT NULL").withColumnRenamed(
        "file_name", "version"
    )
    events = polls.unionByName(
        download_events.drop("file_id"), allowMissingColumns=True
    )
    store = run_micro_batches(
        "arrivals", events, match_events, out_dir or new_scratch_path(spark), pace
    )
    return store.read(ARRIVALS).drop("observed_at")


def match_events(events: DataFrame, store: Store) -> None:
    """Upsert each poll's earliest on-time download, regardless of event arrival order.

    A download that arrives before its poll is buffered until the poll arrives. Only captures
    referenced by the batch are matched and rewritten.
    """
    events = materialize(events)
    capture_ids = events.select("capture_id")
    unmatched = store.read(UNMATCHED_DOWNLOADS, near=capture_ids)
    all_events = events.unionByName(
        store.read(ARRIVALS, near=capture_ids).drop("arrived")
    )
    polls = (
        all_events.filter("observed_at IS NOT NULL").select(_POLL_COLUMNS).distinct()
    )
    downloads = (
        all_events.filter("download_id IS NOT NULL")
        .drop("observed_at")
        .unionByName(unmatched)
    )
    joined = materialize(
        salted_join(
            downloads.distinct(),
            polls,
            ["capture_id", "version"],
            ["download_id"],
            "left",
        )
    )
    matched = joined.filter("observed_at IS NOT NULL")
    on_time = matched.filter(
        f"landed_at BETWEEN observed_at AND observed_at + INTERVAL {WAIT_SECONDS} SECONDS"
    )
    order_by = ["landed_at", "download_id"]
    earliest = first_row_per_group(
        on_time.select("capture_id", *order_by), ["capture_id"], order_by
    )
    arrivals = polls.join(earliest, "capture_id", "left")
    store.commit(
        {
            ARRIVALS: arrivals.withColumn("arrived", col("download_id").isNotNull()),
            UNMATCHED_DOWNLOADS: joined.filter("observed_at IS NULL"),
        },
        removals={
            UNMATCHED_DOWNLOADS: unmatched.join(matched, "download_id", "left_semi")
        },
    )
