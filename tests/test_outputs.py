"""Tests for the output files written by the archive and validation jobs."""

from datetime import date, datetime

from rxlists.plans import archive_sql, exports_sql
from rxlists.plans.archive import clean_dataset, jsonl_sink, stray_rows
from rxlists.plans.exports import licence_validation
from rxlists.standard_lists import STANDARD_SPECS
from tests.support.odd_tables import specs_to_rows
from tests.support.tables import append_rows, assert_rows_equal, copy_tables, run_sql
from tests.support.workbooks import cells

ROW_KEY = "source_id, fetched_at, dataset, row_idx"


def query_rows(data_dir: str, sql: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def write_small_archive(odd_dir: str, target_dir: str) -> str:
    """Write two editions of one active substance list, with rows in reverse order."""
    copy_tables(odd_dir, target_dir, "source_catalog")
    append_rows(target_dir, "dataset_specs", specs_to_rows(STANDARD_SPECS))
    editions = {
        1: [cells("ETKİN MADDE", "KODU"), cells(" çinko/a ", "007"), cells(5, 8)],
        2: [cells("KODU"), cells(3), cells(), cells(4)],
    }
    rows = [
        (4, datetime(2024, month, 1), "Sheet1", row_idx, row)
        for month, grid in editions.items()
        for row_idx, row in enumerate(grid, 5)
    ]
    append_rows(target_dir, "sheet_rows", reversed(rows))
    return target_dir


def test_jsonl_sink_overwrites_outputs_with_single_ordered_file(
    spark, odd_dir, tmp_path
):
    archive_dir = tmp_path / "out" / "archive"
    for name in ("etkin_maddeler.jsonl", "ilac_fiyatlari.jsonl"):
        (archive_dir / name).mkdir(parents=True)
        (archive_dir / name / "part-earlier.txt").write_text("{}\n")
    data_dir = write_small_archive(odd_dir, str(tmp_path / "data"))

    lines_df = jsonl_sink(spark, data_dir, str(archive_dir.parent), single_file=True)

    (part_file,) = (archive_dir / "etkin_maddeler.jsonl").glob("part-*")
    assert part_file.read_text(encoding="utf-8") == (
        '{"etkin_madde_adi":"çinko/a","basvuru_dosyasi_sayisi":7}\n'
        '{"etkin_madde_adi":null,"basvuru_dosyasi_sayisi":8}\n'
        '{"basvuru_dosyasi_sayisi":3.0}\n'
        '{"basvuru_dosyasi_sayisi":4.0}\n'
    )
    assert lines_df.count() == 4


def test_backfill_reports_rejections_and_overwrites_on_rerun(spark, odd_dir, tmp_path):
    out_dir = str(tmp_path / "out")
    clean_dataset(spark, odd_dir, out_dir)
    rejected_df = spark.read.parquet(f"{out_dir}/reports/rejected_editions").filter(
        "reason IS NOT NULL"
    )
    validation_rows = query_rows(odd_dir, archive_sql.SCHEMA_GATE)
    assert_rows_equal(
        rejected_df.drop("reason"),
        [row[:4] for row in validation_rows if row[3] != "accepted"],
    )

    clean_dataset(
        spark,
        write_small_archive(odd_dir, str(tmp_path / "data")),
        out_dir,
        keep_mixed=True,
    )

    values_df = spark.read.parquet(f"{out_dir}/cleaned").select("value")
    assert_rows_equal(
        values_df, [(value,) for value in ("çinko/a", "7", "5", "8", "3", "4")]
    )


def test_stray_rows_splits_cleaned_rows_into_quarantine_and_data(
    spark, odd_dir, tmp_path
):
    stray_rows(spark, odd_dir, str(tmp_path))

    def read_row_keys(name: str):
        return spark.read.parquet(f"{tmp_path}/{name}").select(ROW_KEY.split(", "))

    quarantined_sql = f"SELECT {ROW_KEY} FROM ({archive_sql.STRAY_ROWS})"
    cleaned_sql = f"SELECT {ROW_KEY} FROM ({archive_sql.CLEAN_DATASET})"
    assert_rows_equal(
        read_row_keys("quarantine/stray_rows"), query_rows(odd_dir, quarantined_sql)
    )
    assert_rows_equal(
        read_row_keys("data_rows"),
        query_rows(odd_dir, f"{cleaned_sql} EXCEPT {quarantined_sql}"),
    )


def test_licence_validation_casts_valid_rows_and_quarantines_raw_invalid_rows(
    spark, tmp_path
):
    published_at = datetime(2024, 1, 1)
    valid_row = (
        1,
        published_at,
        0,
        " 8690000000012",
        "X ",
        "",
        "n02be01",
        None,
        None,
        "02.01.2020",
    )
    invalid_row = (1, published_at, 1, " 12", "X ", "", "N02", None, None, "iptal")
    append_rows(tmp_path, "licence_rows", [valid_row, invalid_row, invalid_row])

    result_df = licence_validation(spark, str(tmp_path), f"{tmp_path}/out")

    assert_rows_equal(
        result_df, query_rows(str(tmp_path), exports_sql.LICENCE_VALIDATION)
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/licences"),
        [
            (
                1,
                published_at,
                0,
                "8690000000012",
                "X",
                None,
                "N02BE01",
                None,
                None,
                date(2020, 1, 2),
            )
        ],
    )
    (quarantined_row,) = spark.read.parquet(
        f"{tmp_path}/out/quarantine/licence_rows"
    ).collect()
    assert tuple(quarantined_row) == (
        *invalid_row,
        ["barcode", "atc_code", "licence_date"],
    )
