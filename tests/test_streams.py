"""Streaming results are unaffected by batch boundaries, duplicate deliveries and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from operator import attrgetter
from random import Random

import pytest

from rxlists.sources.store import open_store
from rxlists.state import open_state
from rxlists.streaming import poll_health
from rxlists.streaming.arrivals import UNMATCHED_DOWNLOADS, stream_arrival_match
from rxlists.streaming.folding import Pace
from rxlists.streaming.poll_health import stream_poll_health
from rxlists.streaming.prices import stream_latest_prices
from rxlists.streaming.prices_sql import STREAM_LATEST_PRICES
from rxlists.streaming.refresh import incremental_refresh
from tests.support.plain_tracking import TrackingReference
from tests.support.tables import (
    append_rows,
    as_tuples,
    assert_rows_equal,
    copy_tables,
    load_rows,
    run_sql,
)

ARRIVAL_ORDER = ("received_at", "capture_id")
TRACKING_TABLES = ["downloads", "version_ledger", "raw_snapshots"]


@pytest.fixture
def run_interrupted(spark, odd_dir, as_if_large, tmp_path, failing_commit):
    """Run a stream on three overlapping chunks of each table, injecting two commit failures."""

    def run(
        job, streaming_tables: dict[str, tuple], static_tables: list[str], **options
    ):
        input_dir = str(tmp_path / "data")
        out_dir = str(tmp_path / "out")
        copy_tables(odd_dir, input_dir, *static_tables)

        def append_chunk_and_run(chunk_idx: int):
            for name, sort_columns in streaming_tables.items():
                rows = as_tuples(
                    sorted(load_rows(odd_dir, name), key=attrgetter(*sort_columns))
                )
                size = len(rows) // 3
                append_rows(
                    input_dir, name, rows[chunk_idx * size : (chunk_idx + 1) * size + 9]
                )
            return job(spark, input_dir, out_dir, Pace(files_per_batch=1), **options)

        with failing_commit(after=True):
            append_chunk_and_run(0)
        job(spark, input_dir, out_dir, **options)
        with failing_commit():
            append_chunk_and_run(1)
        return append_chunk_and_run(2)

    return run


def assert_tracked_in_order(spark, outcomes_df, data_dir: str, out_dir: str) -> None:
    reference = TrackingReference(data_dir)
    assert_rows_equal(outcomes_df, reference.incremental_refresh())
    updates = {
        poll.source_id: poll for poll in reference.replay() if poll.status == "updated"
    }
    ledger = reference.ledger | {
        source: poll.version for source, poll in updates.items()
    }
    snapshots = {
        source: (row.version, row.file_id)
        for source, row in reference.snapshots.items()
    }
    snapshots |= {
        source: (p.version, p.landed[-1].file_id) for source, p in updates.items()
    }
    state = open_state(spark, data_dir, out_dir)
    assert_rows_equal(state.ledger(), ledger.items())
    assert_rows_equal(
        state.snapshots(), [(source, *row) for source, row in snapshots.items()]
    )


def test_incremental_refresh(spark, odd_dir, tmp_path, run_interrupted):
    streaming_tables = {"page_captures": ARRIVAL_ORDER}

    outcomes_df = run_interrupted(
        incremental_refresh, streaming_tables, TRACKING_TABLES
    )

    assert_tracked_in_order(spark, outcomes_df, odd_dir, str(tmp_path / "out"))


@pytest.mark.parametrize("files_per_batch", [1, 2, None])
def test_captures_are_applied_in_arrival_order_across_files(
    spark, odd_dir, tmp_path, failing_commit, files_per_batch
):
    input_dir = str(tmp_path / "data")
    out_dir = str(tmp_path / "out")
    copy_tables(odd_dir, input_dir, *TRACKING_TABLES)
    captures = as_tuples(load_rows(odd_dir, "page_captures"))
    Random(files_per_batch or 0).shuffle(captures)
    for file_idx in range(3):
        append_rows(input_dir, "page_captures", captures[file_idx::3])

    with failing_commit(after=True):
        incremental_refresh(spark, input_dir, out_dir, Pace(files_per_batch))
    outcomes_df = incremental_refresh(spark, input_dir, out_dir, Pace(files_per_batch))

    assert_tracked_in_order(spark, outcomes_df, odd_dir, out_dir)


def test_poll_health_counts_late_arriving_captures(odd_dir, run_interrupted):
    streaming_tables = {"page_captures": ("source_id", "capture_id")}

    counts_df = run_interrupted(
        stream_poll_health, streaming_tables, ["source_catalog"]
    )

    assert_rows_equal(counts_df, TrackingReference(odd_dir).stream_poll_health())


def test_large_catalog_join_spreads_skewed_key_across_partitions(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(poll_health, "MAX_BUSY_SOURCES", 1)
    monkeypatch.setattr(poll_health, "CATALOG_SALTS", 1)
    polls_df = spark.range(2000).selectExpr(
        "id AS capture_id", "IF(id < 30, id, 1) AS source_id"
    )
    catalog_df = spark.range(20).selectExpr(
        "id AS source_id", "IF(id = 1, 'a', 'b') AS source_name"
    )

    joined_df = poll_health.with_source_name(polls_df, catalog_df, polls_df)

    assert dict(joined_df.groupBy("source_name").count().collect()) == {
        "a": 1971,
        "b": 19,
        "": 10,
    }
    tasks_df = joined_df.selectExpr("spark_partition_id() AS task", "source_name")
    assert (
        max(
            row["count"] for row in tasks_df.groupBy(tasks_df.columns).count().collect()
        )
        < 700
    )


def test_captures_and_downloads_match_in_either_order(
    spark, odd_dir, tmp_path, run_interrupted
):
    streaming_tables = {"page_captures": ARRIVAL_ORDER, "downloads": ("file_id",)}

    arrivals_df = run_interrupted(stream_arrival_match, streaming_tables, [])

    assert_rows_equal(arrivals_df, TrackingReference(odd_dir).stream_arrival_match())
    unmatched_df = open_store(spark, str(tmp_path / "out"), "arrivals").read(
        UNMATCHED_DOWNLOADS
    )
    assert unmatched_df.join(arrivals_df, ["capture_id", "version"]).isEmpty()


def test_latest_prices_with_editions_split_across_batches(odd_dir, run_interrupted):
    prices_df = run_interrupted(stream_latest_prices, {"price_rows": ("row_idx",)}, [])

    expected = run_sql(odd_dir, STREAM_LATEST_PRICES).to_pylist()
    assert_rows_equal(prices_df, [tuple(row.values()) for row in expected])


def test_processing_time_trigger_picks_up_new_files(spark, tmp_path):
    input_dir = str(tmp_path / "data")
    out_dir = str(tmp_path / "out")
    append_rows(
        input_dir, "price_rows", [(1, datetime(2024, 1, 1), 0, "PAROL", None, "1")]
    )
    append_rows(
        tmp_path, "price_rows", [(1, datetime(2024, 2, 1), 0, "PAROL", None, "2")]
    )

    def wait_for_commit(generation: int) -> None:
        deadline = time.monotonic() + 120
        while open_store(spark, out_dir, "prices").generation < generation:
            assert time.monotonic() < deadline
            time.sleep(0.2)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_latest_prices, spark, input_dir, out_dir, Pace(interval="1 second")
        )
        try:
            wait_for_commit(1)
            (staged_file,) = (tmp_path / "price_rows.parquet").iterdir()
            staged_file.rename(f"{input_dir}/price_rows.parquet/later.parquet")
            wait_for_commit(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()

    assert_rows_equal(future.result().select("price"), [(2,)])
