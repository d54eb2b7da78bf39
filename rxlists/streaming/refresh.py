"""Track list versions incrementally from a stream of polls."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from rxlists.operators.common.ordered import last_row_per_group
from rxlists.operators.tracking.links import parse_first_link
from rxlists.operators.tracking.versions import is_update, replay_polls
from rxlists.sources.scratch import materialize, new_scratch_path
from rxlists.sources.store import Store, StoredTable
from rxlists.sources.tables import (
    file_time,
    is_file_modified_since,
    read_table,
    ensure_min_partitions,
    stream_table,
)
from rxlists.state import TRACKING_STORE, TrackingState
from rxlists.streaming.folding import Pace, run_micro_batches

POLL_OUTCOMES = StoredTable(
    "poll_outcomes",
    "capture_id bigint, source_id bigint, status string, version string, last_version string",
    split_by="capture_id div 1000000",
)
PENDING_LINKS = StoredTable(
    "held_links",
    """capture_id bigint, source_id bigint, received_at timestamp_ntz, link_status string,
    version string""",
    split_by=POLL_OUTCOMES.split_by,
)

_ARRIVAL_ORDER = ["received_at", "capture_id"]


def incremental_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Commit each new version once as polls stream in, retrying failures at the next poll.

    Captures already on disk are applied in ``received_at`` order, however they are split across
    files and batches. A capture whose file arrives after newer captures were processed is still
    applied, out of order. Returns the outcome of every capture processed so far.
    """
    captures = stream_table(spark, data_dir, "page_captures", pace.files_per_batch)
    captures = captures.select("*", file_time())
    batch_handler = partial(apply_polls, data_dir=data_dir)
    store = run_micro_batches(
        TRACKING_STORE,
        captures,
        batch_handler,
        out_dir or new_scratch_path(spark),
        pace,
    )
    return store.read(POLL_OUTCOMES)


def apply_polls(captures: DataFrame, store: Store, data_dir: str) -> None:
    """Atomically commit the outcomes, ledger and snapshots for a batch of captures.

    Captures that already have an outcome come from a redelivery or replayed batch and are skipped.
    A capture is deferred to a later batch if an unprocessed file contains an earlier capture.
    """
    batch_links = parse_first_link(ensure_min_partitions(captures)).select(
        *PENDING_LINKS.columns, "file_time"
    )
    links = batch_links.unionByName(store.read(PENDING_LINKS), allowMissingColumns=True)
    max_file_time = F.max("file_time").alias("file_time")
    links = materialize(links.groupBy(PENDING_LINKS.columns).agg(max_file_time))
    bounds = links.selectExpr(
        "min(capture_id) AS lowest_id",
        "max(capture_id) AS highest_id",
        "string(max(received_at)) AS last_received",
        "max(file_time) AS file_time",
    ).first()
    if bounds.file_time is None:
        return

    # The stream reads files oldest first. Both predicates prune whole files or row groups.
    backlog = read_table(store.spark, data_dir, "page_captures").filter(
        is_file_modified_since(bounds.file_time)
        & (col("received_at") <= lit(bounds.last_received).cast("timestamp_ntz"))
    )
    backlog = backlog.select(_ARRIVAL_ORDER).join(links, "capture_id", "left_anti")
    is_ready = _is_received_before_all(_filter_unprocessed_captures(backlog, store))

    state = TrackingState(store, data_dir)
    unprocessed_links = _filter_unprocessed_captures(links, store)
    downloads = read_table(store.spark, data_dir, "downloads")
    polls = materialize(
        replay_polls(
            unprocessed_links.filter(is_ready),
            state.ledger(near=links.select("source_id")),
            downloads.filter(
                col("capture_id").between(bounds.lowest_id, bounds.highest_id)
            ),
        )
    )
    updates = last_row_per_group(
        polls.filter(is_update()), ["source_id"], _ARRIVAL_ORDER
    )
    extra_changes = {
        POLL_OUTCOMES: polls,
        PENDING_LINKS: unprocessed_links.filter(~is_ready),
    }
    state.commit(updates, extra_changes, replacing=[PENDING_LINKS])


def _filter_unprocessed_captures(captures: DataFrame, store: Store) -> DataFrame:
    stored_outcomes = store.read(POLL_OUTCOMES, near=captures.select("capture_id"))
    return captures.join(stored_outcomes, "capture_id", "left_anti")


def _is_received_before_all(other_captures: DataFrame) -> Column:
    """Return a predicate that is true for captures received before all of ``other_captures``."""
    earliest = other_captures.agg(F.min(struct(*_ARRIVAL_ORDER)).alias("first")).select(
        "first.*"
    )
    received_at, capture_id = earliest.selectExpr(
        "string(received_at)", "capture_id"
    ).first()
    if capture_id is None:
        return lit(True)
    cutoff = struct(
        lit(received_at).cast("timestamp_ntz"), lit(capture_id).cast("bigint")
    )
    return struct(*_ARRIVAL_ORDER) < cutoff
