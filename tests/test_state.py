"""Check that state commits are atomic and reruns are idempotent."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from rxlists.plans.products import (
    PRODUCT_MASTER,
    load_licence_rows,
    product_master_upsert,
)
from rxlists.plans.products_sql import PRODUCT_MASTER_UPSERT
from rxlists.plans.refresh import run_refresh
from rxlists.sources.store import Store, StoredTable, open_store
from rxlists.sources.tables import read_table
from rxlists.state import TRACKING_STORE
from tests.support.plain_tracking import TrackingReference
from tests.support.tables import append_rows, assert_rows_equal, run_sql

NUMBERS_TABLE = StoredTable(
    "numbers", "id bigint, label string", split_by="id div 50000", key=("id",)
)


def make_numbers_df(spark, start: int, end: int, label: str):
    return spark.range(start, end).withColumn("label", lit(label))


def count_stored_rows(store_dir) -> int:
    return sum(pq.read_metadata(file).num_rows for file in store_dir.rglob("*.parquet"))


def test_commit_writes_only_changed_rows(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    assert store.read(NUMBERS_TABLE).isEmpty()
    store.commit({NUMBERS_TABLE: make_numbers_df(spark, 0, 100_000, "old")})

    affected_df = store.read(NUMBERS_TABLE, near=spark.range(12, 22))
    store.commit({NUMBERS_TABLE: affected_df.withColumn("label", lit("new"))})

    assert count_stored_rows(tmp_path) == 100_010
    by_label = Store(spark, str(tmp_path)).read(NUMBERS_TABLE).groupBy("label")
    assert_rows_equal(
        by_label.agg(count("*"), F.min("id")), [("old", 99_990, 0), ("new", 10, 12)]
    )


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("rxlists.sources.store.FOLDERS_PER_MERGE", 2)
    store = Store(spark, str(tmp_path))
    for start in range(3):
        store.commit({NUMBERS_TABLE: make_numbers_df(spark, start, 4, f"from {start}")})
    store.commit(
        {NUMBERS_TABLE: make_numbers_df(spark, 4, 5, "added")},
        removals={NUMBERS_TABLE: spark.range(3, 4)},
    )

    assert_rows_equal(
        store.read(NUMBERS_TABLE),
        [(0, "from 0"), (1, "from 1"), (2, "from 2"), (4, "added")],
    )
    assert (
        len(
            {file.rpartition("/")[0] for file in store.read(NUMBERS_TABLE).inputFiles()}
        )
        == 1
    )
    store.commit(
        {NUMBERS_TABLE: make_numbers_df(spark, 0, 0, "")},
        removals={NUMBERS_TABLE: spark.range(9)},
    )
    assert store.read(NUMBERS_TABLE).isEmpty()


def test_commit_from_stale_writer_is_rejected(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    first_writer.commit({NUMBERS_TABLE: make_numbers_df(spark, 0, 1, "first")})

    with pytest.raises(FileExistsError):
        second_writer.commit({NUMBERS_TABLE: make_numbers_df(spark, 0, 1, "second")})

    assert_rows_equal(Store(spark, str(tmp_path)).read(NUMBERS_TABLE), [(0, "first")])


def test_refresh_recovers_from_failed_commit_and_is_idempotent(
    spark, odd_dir, tmp_path, failing_commit
):
    out_dir = str(tmp_path)
    reference = TrackingReference(odd_dir)
    with failing_commit():
        run_refresh(spark, odd_dir, out_dir)
    assert open_store(spark, out_dir, TRACKING_STORE).generation == 0

    report_df, _ = run_refresh(spark, odd_dir, out_dir)
    assert_rows_equal(
        report_df.select("source_id", "status"),
        [row[:2] for row in reference.refresh_sources()],
    )

    report_df, state = run_refresh(spark, odd_dir, out_dir)
    assert report_df.filter("updated").isEmpty()
    assert open_store(spark, out_dir, TRACKING_STORE).generation == 1
    assert_rows_equal(
        state.ledger(), [row[:2] for row in reference.version_ledger_upsert()]
    )
    assert_rows_equal(
        state.snapshots(),
        [(row[0], *row[2:4]) for row in reference.raw_snapshot_publish()],
    )


def test_product_master_handles_late_partial_duplicate_and_failed_loads(
    spark, odd_dir, tmp_path, failing_commit
):
    licences_df = read_table(spark, odd_dir, "licence_rows")
    is_recent = expr("published_at > '2024-06-01' AND row_idx > 3")

    def load_batch(batch_df):
        store = Store(spark, str(tmp_path))
        load_licence_rows(store, batch_df)
        return store.read(PRODUCT_MASTER)

    committed_rows = load_batch(licences_df.filter(is_recent)).collect()
    with failing_commit():
        load_batch(licences_df.filter(~is_recent))
    assert_rows_equal(Store(spark, str(tmp_path)).read(PRODUCT_MASTER), committed_rows)
    load_batch(licences_df.filter(~is_recent))
    master_df = load_batch(
        licences_df.filter("site_id = 1 AND published_at < '2024-05-01'")
    )

    expected = run_sql(odd_dir, PRODUCT_MASTER_UPSERT).to_pylist()
    assert_rows_equal(
        master_df.drop("row_idx"), [tuple(row.values()) for row in expected]
    )


def test_product_master_merges_only_new_files(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    out_dir = tmp_path / "out"

    def publish_edition(site_id: int, month: int, *barcodes: str) -> None:
        edition_key = (site_id, datetime(2024, month, 1))
        rows = [
            (*edition_key, n, barcode, *[None] * 6)
            for n, barcode in enumerate(barcodes)
        ]
        append_rows(data_dir, "licence_rows", rows)

    publish_edition(1, 2, *map(str, range(100)))
    publish_edition(2, 2, "7")
    product_master_upsert(spark, data_dir, str(out_dir))
    n_rows_before = count_stored_rows(out_dir)

    product_master_upsert(spark, data_dir, str(out_dir))
    assert open_store(spark, str(out_dir), "products").generation == 2

    publish_edition(2, 1, "7", "8")
    master_df = product_master_upsert(spark, data_dir, str(out_dir))
    assert count_stored_rows(out_dir) - n_rows_before < 10
    listing_status_df = master_df.filter("site_id = 2").select(
        "barkod", F.month("first_seen"), "is_listed"
    )
    assert_rows_equal(listing_status_df, [("7", 1, True), ("8", 1, False)])
