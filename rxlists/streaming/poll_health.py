"""Daily counts of poll outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
)

from rxlists.operators.common.joins import broadcast_if_small
from rxlists.operators.tracking.links import parse_first_link
from rxlists.sources.scratch import new_scratch_path
from rxlists.sources.store import Store, StoredTable
from rxlists.sources.tables import read_tables, stream_table
from rxlists.streaming.folding import Pace, run_micro_batches

POLL_HEALTH = StoredTable(
    "poll_health",
    """poll_day date, source_name string, n_captures bigint, n_found bigint, n_no_link bigint,
    n_hidden bigint, n_error bigint""",
    split_by="year(poll_day)",
    key=("poll_day", "source_name"),
)

# If the catalog is too large to broadcast, only the hot keys (sources with the most captures so
# far) are broadcast. The rest are salted uniformly, since any source may become hot later.
MAX_BUSY_SOURCES = 10_000
CATALOG_SALTS = 16

_STATUS_BY_COUNT_COLUMN = {
    "n_found": "found",
    "n_no_link": "no_link",
    "n_hidden": "link_hidden",
    "n_error": "error",
}


def stream_poll_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain daily counts of poll outcomes per list name from the stream of captures.

    Each capture is counted once, on the day it was observed, however late it arrives. Deduplication
    keeps every capture id in state, because a watermark would also drop late captures.
    """
    catalog, capture_history = read_tables(
        spark, data_dir, "source_catalog", "page_captures"
    )
    captures = stream_table(spark, data_dir, "page_captures", pace.files_per_batch)
    polls = (
        parse_first_link(captures)
        .drop("link_url", "version")
        .dropDuplicates(["capture_id"])
    )
    counts = count_outcomes(with_source_name(polls, catalog, capture_history))
    out_dir = out_dir or new_scratch_path(spark)
    store = run_micro_batches(
        "poll_health", counts, _upsert_counts, out_dir, pace, output_mode="update"
    )
    return store.read(POLL_HEALTH)


def count_outcomes(polls: DataFrame) -> DataFrame:
    """Count already deduplicated polls by day and list name, in total and per link status."""
    poll_day = col("observed_at").cast("date").alias("poll_day")
    return polls.groupBy(poll_day, "source_name").agg(
        count("*").alias("n_captures"),
        *[
            count_if(col("link_status") == _STATUS_BY_COUNT_COLUMN[name]).alias(name)
            for name in _STATUS_BY_COUNT_COLUMN
        ],
    )


def with_source_name(
    polls: DataFrame, catalog: DataFrame, capture_history: DataFrame
) -> DataFrame:
    """Add ``source_name`` to each poll, using an empty string for untracked sources.

    A stream's key distribution isn't known in advance, so hot keys come from ``capture_history``.
    """
    source_names, is_small = broadcast_if_small(
        catalog.select("source_id", "source_name")
    )
    if is_small:
        return polls.join(source_names, "source_id", "left").fillna("", "source_name")
    source_counts = (
        capture_history.groupBy("source_id").count().orderBy(desc("count"), "source_id")
    )
    hot_sources = source_counts.limit(MAX_BUSY_SOURCES).join(
        source_names, "source_id", "left"
    )
    hot_sources, _ = broadcast_if_small(
        hot_sources.selectExpr("source_id", "ifnull(source_name, '') AS busy_name")
    )
    # Polls resolved by the hot-key join need no match in the second join, so any partition will do.
    row_hash = F.hash("capture_id")
    salt = when(col("busy_name").isNull(), pmod(row_hash, CATALOG_SALTS)).otherwise(
        row_hash
    )
    polls = polls.join(hot_sources, "source_id", "left").withColumn("salt", salt)
    source_names = source_names.withColumn(
        "salt", explode(sequence(lit(0), lit(CATALOG_SALTS - 1)))
    )
    joined = polls.join(source_names, ["source_id", "salt"], "left")
    resolved_name = coalesce("busy_name", "source_name", lit(""))
    return joined.withColumn("source_name", resolved_name).drop("busy_name", "salt")


def _upsert_counts(counts: DataFrame, store: Store) -> None:
    """Upsert the counts. This is idempotent because the stream emits totals, not increments."""
    store.commit({POLL_HEALTH: counts})
