"""Test the change feed and workbook archiving. The pages and corrupt files are synthetic."""

from collections import Counter
from datetime import datetime

import pytest

from rxlists.plans.archive import clean_dataset
from rxlists.plans.datasets import clean_all, refresh_and_clean
from rxlists.plans.turnover import (
    ARCHIVE_STORE,
    ARCHIVED_ROWS,
    QUARANTINED_WORKBOOKS,
    REMAINING_WORKBOOKS,
    archive_superseded_workbooks,
    refresh_change_feed,
)
from rxlists.sources.store import open_store
from rxlists.standard_lists import STANDARD_SPECS
from tests.support.odd_tables import specs_to_rows
from tests.support.tables import append_rows, assert_rows_equal
from tests.support.workbooks import cells, build_workbook

RAW_NAME = "ilac_fiyat_listesi.xlsx"


def build_drug_workbook(*names: str) -> bytes:
    grid = dict(
        enumerate([cells(None, "İLAÇ ADI"), *[cells(None, name) for name in names]], 1)
    )
    return build_workbook(
        {"REFERANS BAZLI İLAÇ LİSTESİ": grid, "Notes": {4: cells("a", 1)}, "Empty": {}}
    )


# file_id -> (source_id, day modified, content)
FILES = {
    10: (1, 1, b"cut off"),
    11: (1, 2, build_drug_workbook("A", "B", "B", "C")),
    12: (1, 2, build_drug_workbook("D", "C", "B")),
    13: (1, 2, build_drug_workbook("LATER")),
    20: (2, 1, build_workbook({"Empty": {}})),
    21: (2, 2, build_drug_workbook("A")),
    30: (3, 1, build_drug_workbook("SHARED")),
    31: (3, 2, b""),
    40: (4, 1, build_drug_workbook("A")),
}
OLD_FILE_ID_BY_SOURCE = {1: 11, 2: 20, 3: 30, 4: 40, 5: 40, 6: 30}
NEW_FILE_ID_BY_SOURCE = {1: 12, 2: 21, 3: 31, 4: 404, 5: 21, 7: 21}


@pytest.fixture
def data(tmp_path) -> str:
    input_dir = tmp_path / "data"
    timestamp = datetime(2024, 1, 9)
    url = "https://a.example"
    html = '<a href="/new.xlsx">'
    tables = {
        "dataset_specs": specs_to_rows(STANDARD_SPECS),
        "source_catalog": [
            (n, n, "Fiyat_Listesi", 0, url, "/", RAW_NAME) for n in range(1, 8)
        ],
        "raw_snapshots": [
            (source, "old.xlsx", file_id)
            for source, file_id in OLD_FILE_ID_BY_SOURCE.items()
        ],
        "page_captures": [
            (source, 1, source, timestamp, timestamp, url, html)
            for source in NEW_FILE_ID_BY_SOURCE
        ]
        * 2,
        "downloads": [
            (n, n, "new.xlsx", file_id, timestamp)
            for n, file_id in NEW_FILE_ID_BY_SOURCE.items()
        ]
        * 2,
        "workbooks": [
            (file_id, source, RAW_NAME, datetime(2024, 1, modified_day), content)
            for file_id, (source, modified_day, content) in FILES.items()
        ],
        "sheet_rows": [],
    }
    for name, rows in tables.items():
        append_rows(input_dir, name, rows)
    return str(input_dir)


def test_change_feed(spark, as_if_large, data, tmp_path):
    feed_df = refresh_change_feed(spark, data, str(tmp_path))

    expected = [
        (1, '{"ilac_adi":"A"}', 1, 0, False),
        (1, '{"ilac_adi":"B"}', 2, 1, False),
        (1, '{"ilac_adi":"D"}', 0, 1, False),
        (2, '{"ilac_adi":"A"}', 0, 1, True),
        (7, '{"ilac_adi":"A"}', 0, 1, True),
    ]
    assert_rows_equal(feed_df.drop("dataset"), expected)
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/changes/*/dataset=drug_prices"), expected
    )
    failures_df = spark.read.parquet(f"{tmp_path}/reports/change_feed")
    assert_rows_equal(
        failures_df.select("source_id", "status", "reason"),
        [
            (3, "error", "ValueError: the file is empty"),
            (4, "missing", "the workbook is not stored"),
        ],
    )


def test_change_feed_matches_output_diff_after_refresh(spark, sample_dir, tmp_path):
    dataset_by_output = {spec.output_name: spec.dataset for spec in STANDARD_SPECS}

    def run_and_count_lines(job) -> Counter:
        job(spark, sample_dir, str(tmp_path))
        return Counter(
            (int(path.parent.name), dataset_by_output[path.name], line.decode())
            for path in tmp_path.glob("sources/*/*")
            for line in path.read_bytes().splitlines()
        )

    feed_df = refresh_change_feed(spark, sample_dir, str(tmp_path))
    before = run_and_count_lines(clean_all)
    after = run_and_count_lines(refresh_and_clean)

    changes = [
        (*key, before[key], after[key])
        for key in before | after
        if before[key] != after[key]
    ]
    assert changes
    assert_rows_equal(feed_df.drop("full_load"), changes)


def test_archiving_resumes_idempotently(spark, data, tmp_path, failing_commit):
    out_dir = str(tmp_path / "out")
    for _ in ("the refresh", "the move"):
        with failing_commit(after=True):
            archive_superseded_workbooks(spark, data, out_dir)

    report_df = archive_superseded_workbooks(spark, data, out_dir)

    assert_rows_equal(
        report_df,
        [
            (10, 1, "quarantined", None, None, 0),
            (11, 1, "archived", 6, 7, len(FILES[11][2])),
            (12, 1, "current", None, None, 0),
            (13, 1, "kept", None, None, 0),
            (20, 2, "archived", 0, 0, len(FILES[20][2])),
            (21, 2, "current", None, None, 0),
            (30, 3, "current", None, None, 0),
            (31, 3, "current", None, None, 0),
            (40, 4, "kept", None, None, 0),
        ],
    )
    store = open_store(spark, out_dir, ARCHIVE_STORE)
    assert store.read(ARCHIVED_ROWS).count() == 6
    assert_rows_equal(
        store.read(QUARANTINED_WORKBOOKS).select("file_id", "content"),
        [(10, b"cut off")],
    )
    assert_rows_equal(
        store.read(REMAINING_WORKBOOKS).select("file_id", "content"),
        [(file_id, FILES[file_id][2]) for file_id in (12, 13, 21, 30, 31, 40)],
    )
    cleaned_df = clean_dataset(spark, data, out_dir).select("row_idx", "value")
    assert_rows_equal(cleaned_df, [(2, "A"), (3, "B"), (4, "B"), (5, "C")])
