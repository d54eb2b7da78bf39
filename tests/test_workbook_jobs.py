"""Test workbook cleaning results and output files against a sequential reference implementation."""

import json
from collections import Counter
from functools import cache
from pathlib import Path

import pytest

from rxlists.jobs import JOBS
from rxlists.plans.datasets import clean_all, ordered_dataset_export, refresh_and_clean
from rxlists.standard_lists import STANDARD_SPECS
from rxlists.streaming.workbooks import stream_clean_workbooks
from tests.support.plain_cleaning import CleaningReference
from tests.support.plain_tracking import SUCCESS_STATUSES, TrackingReference
from tests.support.tables import (
    append_rows,
    as_tuples,
    assert_rows_equal,
    copy_tables,
    load_rows,
)

get_cleaning_reference = cache(CleaningReference)


def read_records(path: Path) -> list[dict]:
    """Read a JSON Lines file, converting numbers and booleans back to their cleaned string form."""

    def stringify_bool(value: object) -> object:
        return str(value).lower() if isinstance(value, bool) else value

    def parse_record(line: bytes) -> dict:
        record = json.loads(
            line, parse_int=str, parse_float=lambda text: text.removesuffix(".0")
        )
        return {key: stringify_bool(value) for key, value in record.items()}

    return [parse_record(line) for line in path.read_bytes().splitlines()]


def read_source_outputs(out_dir: Path) -> dict[tuple[int, str], list[dict]]:
    return {
        (int(p.parent.name), p.name): read_records(p)
        for p in out_dir.glob("sources/*/*")
    }


def count(records: dict | None) -> int | None:
    return None if records is None else len(records)


@pytest.mark.parametrize("spec", STANDARD_SPECS, ids=lambda spec: spec.dataset)
def test_dataset_rows_output_and_report(spark, data_dir, tmp_path, spec):
    cleaned = [
        row
        for row in get_cleaning_reference(data_dir).every_workbook()
        if row[1] == spec
    ]
    records = [
        (file.file_id, row_idx, record)
        for file, _, _, by_row in cleaned
        for row_idx, record in (by_row or {}).items()
    ]

    result_df = JOBS[spec.dataset](spark, data_dir, str(tmp_path))

    assert records
    assert result_df.columns == ["file_id", "row_idx", *spec.names]
    assert_rows_equal(
        result_df,
        [(*row_key, *map(record.get, spec.names)) for *row_key, record in records],
    )
    part_files = (tmp_path / "datasets" / spec.output_name).glob("part-*")
    written = [record for part in part_files for record in read_records(part)]
    assert Counter(map(str, written)) == Counter(str(record) for *_, record in records)
    report_df = spark.read.parquet(str(tmp_path / "reports" / spec.dataset))
    assert_rows_equal(
        report_df.selectExpr("file_id", "status", "n_rows", "reason IS NULL"),
        [
            (f.file_id, status, count(by_row), status == "written")
            for f, _, status, by_row in cleaned
        ],
    )


def test_ordered_export(spark, data_dir, tmp_path):
    cleaned = sorted(
        get_cleaning_reference(data_dir).every_workbook(),
        key=lambda row: row[0].file_id,
    )

    result_df = ordered_dataset_export(spark, data_dir, str(tmp_path))

    expected = []
    for spec in get_cleaning_reference(data_dir).specs:
        part_files = sorted((tmp_path / "datasets" / spec.output_name).glob("part-*"))
        records_per_file = [
            by_row or {} for _, file_spec, _, by_row in cleaned if file_spec == spec
        ]
        written = [record for part in part_files for record in read_records(part)]
        assert written == [
            record for by_row in records_per_file for record in by_row.values()
        ]
        lines = [
            line.decode()
            for part in part_files
            for line in part.read_bytes().splitlines()
        ]
        expected += [
            (spec.dataset, n, spec.output_name, line) for n, line in enumerate(lines)
        ]
    assert_rows_equal(result_df, expected)


def build_expected_outputs(outcomes: list[tuple]) -> dict[tuple[int, str], list[dict]]:
    return {
        (source_id, spec.output_name): list(records.values())
        for source_id, spec, status, records in outcomes
        if status == "written"
    }


def test_clean_all(spark, data_dir, tmp_path):
    file_ids = {
        row.source_id: row.file_id for row in load_rows(data_dir, "raw_snapshots")
    }
    outcomes = list(get_cleaning_reference(data_dir).every_source(file_ids))

    report_df = clean_all(spark, data_dir, str(tmp_path))

    ok_statuses = ("written", "skipped")
    assert_rows_equal(
        report_df,
        [
            (
                source_id,
                spec.dataset,
                spec.output_name,
                status,
                status in ok_statuses,
                count(records),
            )
            for source_id, spec, status, records in outcomes
        ],
    )
    assert read_source_outputs(tmp_path) == build_expected_outputs(outcomes)


def test_refresh_and_clean(spark, data_dir, tmp_path):
    reference = TrackingReference(data_dir)
    polls = reference.latest_polls()
    file_ids = {row[0]: row[3] for row in reference.raw_snapshot_publish()}
    outcomes = list(get_cleaning_reference(data_dir).every_source(file_ids))

    report_df = refresh_and_clean(spark, data_dir, str(tmp_path))

    assert_rows_equal(
        report_df,
        [
            (source, spec.dataset, polls[source].status, file_ids.get(source), status)
            + (
                count(records),
                polls[source].status in SUCCESS_STATUSES
                and status in ("written", "skipped"),
            )
            for source, spec, status, records in outcomes
        ],
    )
    assert read_source_outputs(tmp_path) == build_expected_outputs(outcomes)


def assert_latest_valid_workbooks_are_current(
    result_df, data_dir: str, out_dir: Path
) -> None:
    cleaned = sorted(
        get_cleaning_reference(data_dir).every_workbook(),
        key=lambda row: (row[0].modified_at, row[0].file_id),
    )
    current_files = {
        (f.source_id, spec): f for f, spec, status, _ in cleaned if status == "written"
    }
    assert_rows_equal(
        result_df,
        [
            (file.file_id, spec.dataset, file.source_id, status, count(records))
            + (current_files.get((file.source_id, spec)) is file,)
            for file, spec, status, records in cleaned
        ],
    )
    chronological_outcomes = [(file.source_id, *outcome) for file, *outcome in cleaned]
    assert read_source_outputs(out_dir) == build_expected_outputs(
        chronological_outcomes
    )


def test_stream_clean_workbooks(spark, sample_dir, tmp_path):
    result_df = stream_clean_workbooks(spark, sample_dir, str(tmp_path))

    assert_latest_valid_workbooks_are_current(result_df, sample_dir, tmp_path)


def test_stream_clean_workbooks_resumes_after_failed_commit(
    spark, odd_dir, as_if_large, tmp_path, failing_commit
):
    input_dir = str(tmp_path / "data")
    out_dir = tmp_path / "out"
    workbooks = as_tuples(load_rows(odd_dir, "workbooks"))
    copy_tables(odd_dir, input_dir, "dataset_specs")
    append_rows(input_dir, "workbooks", workbooks[:80])
    stream_clean_workbooks(spark, input_dir, str(out_dir))

    append_rows(input_dir, "workbooks", workbooks[70:])
    with failing_commit():
        stream_clean_workbooks(spark, input_dir, str(out_dir))
    result_df = stream_clean_workbooks(spark, input_dir, str(out_dir))

    assert_latest_valid_workbooks_are_current(result_df, odd_dir, out_dir)
