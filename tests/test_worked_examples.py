"""Test jobs on small, hand-written editions with explicit expected rows."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlists.plans import archive, market, products
from rxlists.standard_lists import RAW_NAMES, STANDARD_SPECS
from tests.support.odd_tables import specs_to_rows
from tests.support.tables import append_rows, assert_rows_equal
from tests.support.workbooks import cells

HEADER = cells("ETKİN MADDE", "KODU")
ACTIVE = "eprescription_active"
PASSIVE = "eprescription_passive"


def make_timestamp(day: int) -> datetime:
    return datetime(2024, 1, day)


def simplify_rows(df: DataFrame) -> DataFrame:
    """Replace timestamps with the day of the month and drop the constant site and source IDs."""
    timestamp_columns = [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]
    return df.withColumns({name: F.day(name) for name in timestamp_columns}).drop(
        "site_id", "source_id"
    )


def write_archive(
    input_dir, source_name: str, *editions: dict[str, dict[int, list]]
) -> str:
    """Write daily editions for one source, starting on day 1 and duplicating every row."""
    catalog_row = (
        1,
        1,
        source_name,
        0,
        "https://a.example",
        "/",
        RAW_NAMES[source_name],
    )
    rows = [
        (1, make_timestamp(day), sheet, row_idx, row)
        for day, sheets in enumerate(editions, 1)
        for sheet, grid in sheets.items()
        for row_idx, row in grid.items()
    ]
    append_rows(input_dir, "dataset_specs", specs_to_rows(STANDARD_SPECS))
    append_rows(input_dir, "source_catalog", [catalog_row])
    append_rows(input_dir, "sheet_rows", rows * 2)
    return str(input_dir)


def write_licences(input_dir, *editions: list[tuple]) -> str:
    """Write one site's daily (barcode, name, holder) editions from day 1, duplicating every row."""
    rows = [
        (1, make_timestamp(day), row_idx, barcode, name, None, None, holder, None, None)
        for day, edition in enumerate(editions, 1)
        for row_idx, (barcode, name, holder) in enumerate(edition)
    ]
    append_rows(input_dir, "licence_rows", rows * 2)
    return str(input_dir)


@pytest.fixture(scope="module")
def licence_dir(spark, tmp_path_factory) -> str:
    return write_licences(
        tmp_path_factory.mktemp("licences"),
        [("1", "Şurup", "X"), ("2", "B", None), ("1", "listed again", "Y")],
        [("2", "B2", "X"), (" 1 ", "Şurup\xa0", "X")],
        [("BARKOD", "only a header", None)],
        [("1", "Şurup", "X"), ("3", "", " ")],
    )


def test_schema_gate_validates_headers(spark, tmp_path):
    input_dir = write_archive(
        tmp_path,
        "Etkin_Madde",
        {"Sheet1": {5: HEADER}},
        {"Sheet1": {5: cells(" kodu", " kodu", "Etkin Madde")}},
        {"Sheet1": {5: cells("KODU", "kodu")}},
        {"Sheet1": {0: cells("title"), 7: cells("")}},
        {"Sheet1": {5: cells(None, "")}},
        {"Sheet1": {6: HEADER}},
        {"sheet1": {5: HEADER}},
    )
    assert_rows_equal(
        simplify_rows(archive.schema_gate(spark, input_dir)).drop("dataset"),
        [
            (1, "accepted", 2),
            (2, "accepted", 1),
            (3, "error", 0),
            (4, "error", 0),
            (5, "no_columns", 0),
            (6, "no_columns", 0),
            (7, "sheet_missing", 0),
        ],
    )


def test_infer_column_types(spark, tmp_path):
    data_grids = [
        {6: cells(True, "007"), 7: cells(False, -2)},
        {6: cells(make_timestamp(1), 1), 8: cells("N/A", 2)},
        {6: cells(None, 1.5), 7: cells("", " NA "), 9: cells(None, None, "note")},
    ]
    input_dir = write_archive(
        tmp_path,
        "Etkin_Madde",
        *[{"Sheet1": {5: HEADER} | grid} for grid in data_grids],
    )
    assert_rows_equal(
        simplify_rows(archive.infer_column_types(spark, input_dir)).drop("dataset"),
        [
            (1, "etkin_madde_adi", "boolean", 2, 0),
            (1, "basvuru_dosyasi_sayisi", "long", 2, 0),
            (2, "etkin_madde_adi", "timestamp", 1, 2),
            (2, "basvuru_dosyasi_sayisi", "double", 2, 1),
            (3, "etkin_madde_adi", "empty", 0, 4),
            (3, "basvuru_dosyasi_sayisi", "string", 2, 2),
        ],
    )


def test_stray_rows_flags_non_data_and_duplicate_rows(spark, tmp_path):
    rows = [
        ("alone",),
        ("a", "x"),
        (" ",),
        (None, "kodu"),
        ("a ", "x"),
        ("a",),
        ("a", " "),
    ]
    rows += [("b", "y"), ("Toplam",), ("Toplam",)]
    grid = dict(enumerate([HEADER, *[cells(*row) for row in rows]], 5))
    assert_rows_equal(
        archive.stray_rows(
            spark, write_archive(tmp_path, "Etkin_Madde", {"Sheet1": grid})
        ).select("row_idx", "reason"),
        [
            (8, "empty"),
            (9, "repeated_header"),
            (10, "duplicate"),
            (14, "footer"),
            (15, "footer"),
        ],
    )


def test_recovery_never_mixes_active_and_passive_products(spark, tmp_path):
    def build_sheet(name: str, header_row: int = 2) -> dict[int, list]:
        return {header_row: cells("İLAÇ ADI", "BARKOD"), header_row + 1: cells(name)}

    input_dir = write_archive(
        tmp_path / "data",
        "SKRS_E-Recete",
        {"Aktif Ürünler": build_sheet("a"), "Pasif Ürünler": build_sheet("p")},
        {"Aktif Ürünler": build_sheet("a")},
        {
            "Sayfa1": build_sheet("a"),
            "PASİF ÜRÜNLER LİSTESİ": build_sheet("p", header_row=0),
        },
        {"Pasif (eski)": build_sheet("p"), "PASİF ÜRÜNLER LİSTESİ": build_sheet("p")},
        {"Sayfa1": build_sheet("either")},
    )

    recovered_df = archive.recovered_editions(spark, input_dir, str(tmp_path)).filter(
        "value IS NOT NULL"
    )

    assert_rows_equal(
        simplify_rows(recovered_df.select("fetched_at", "dataset", "value")),
        [(day, ACTIVE, "a") for day in (1, 2, 3)]
        + [(day, PASSIVE, "p") for day in (1, 3)],
    )
    assert_rows_equal(
        simplify_rows(spark.read.parquet(f"{tmp_path}/reports/ambiguous_sheets")),
        [(5, ACTIVE, "Sayfa1", 2), (5, PASSIVE, "Sayfa1", 2)],
    )


def test_licence_edition_diff(spark, licence_dir):
    assert_rows_equal(
        simplify_rows(products.licence_edition_diff(spark, licence_dir)),
        [
            (2, "2", 1, "changed", "urun_adi,ruhsat_sahibi_firma"),
            (3, "1", 2, "removed", None),
            (3, "2", 2, "removed", None),
            (4, "1", 3, "added", None),
            (4, "3", 3, "added", None),
        ],
    )


def test_product_history(spark, licence_dir):
    history_df = simplify_rows(products.product_history(spark, licence_dir))
    assert_rows_equal(
        history_df.select(
            "barkod", "valid_from", "valid_to", "urun_adi", "ruhsat_sahibi_firma"
        ),
        [
            ("1", 1, 3, "Şurup", "X"),
            ("1", 4, None, "Şurup", "X"),
            ("2", 1, 2, "B", None),
            ("2", 2, 3, "B2", "X"),
            ("3", 4, None, None, None),
        ],
    )


def test_product_catalog(spark, licence_dir):
    prescriptions = [(2, False, 0, "1", "passive"), (2, True, 5, "1", "first")]
    prescriptions += [(2, True, 6, "1", "second"), (3, False, 0, "3", None)]
    append_rows(
        licence_dir,
        "prescription_rows",
        [
            (
                1,
                make_timestamp(day),
                is_active,
                row_idx,
                None,
                barcode,
                None,
                None,
                None,
                prescription_type,
            )
            for day, is_active, row_idx, barcode, prescription_type in prescriptions
        ],
    )
    prices = [
        (1, "SURUP", "0"),
        (1, "surup.", "1,50"),
        (1, "Şurup", "9"),
        (4, "-", "7"),
    ]
    rows = [
        (1, make_timestamp(day), n, name, None, price)
        for n, (day, name, price) in enumerate(prices)
    ]
    append_rows(licence_dir, "price_rows", rows)

    assert_rows_equal(
        simplify_rows(market.product_catalog(spark, licence_dir)),
        [
            (1, "1", "Şurup", None, None, Decimal("1.50")),
            (1, "2", "B", None, None, None),
            (2, "1", "Şurup", True, "first", Decimal("1.50")),
            (2, "2", "B2", None, None, None),
            (4, "1", "Şurup", None, None, None),
            (4, "3", None, False, None, None),
        ],
    )


def test_equivalent_products(spark, tmp_path):
    product_rows = [
        ("10", "ABC 2,5 mg 32 FİLM TABLET", "a + b", "1", True),
        ("9", "XYZ\xa02.5MG 10 film tablet (20 ml)", "B/A", "0,20", False),
        ("11", "QRS 2.5 MG 5 FILMTABLET", "b,a", None, True),
        ("12", "ABC 5 mg 32 FİLM TABLET", "a + b", None, True),
        ("13", "NO STRENGTH 28 TABLET", "a", "1", True),
        ("14", "NO FORM 5 mg 28", "a", "1", True),
        ("15", "HUGE PACK 5 mg 2147483648 TABLET", "a", "1", True),
        ("16", "NO SUBSTANCE 5 mg 28 TABLET", "-", "1", True),
    ]
    for n, (barcode, name, substances, price, is_active) in enumerate(product_rows):
        append_rows(
            tmp_path,
            "licence_rows",
            [(1, make_timestamp(1), n, barcode, name, substances, *[None] * 4)],
        )
        append_rows(
            tmp_path, "price_rows", [(1, make_timestamp(1), n, name, None, price)]
        )
        prescription_row = (
            1,
            make_timestamp(1),
            is_active,
            n,
            None,
            barcode,
            *[None] * 4,
        )
        append_rows(tmp_path, "prescription_rows", [prescription_row])

    assert_rows_equal(
        simplify_rows(market.equivalent_products(spark, str(tmp_path))),
        [
            ("10", "2.5MG", "FILMTABLET", 32, "10", 3, Decimal("0.0313"), "10"),
            ("9", "2.5MG", "FILMTABLET", 10, "10", 3, Decimal("0.0200"), "10"),
            ("11", "2.5MG", "FILMTABLET", 5, "10", 3, None, "10"),
            ("12", "5MG", "FILMTABLET", 32, "12", 1, None, None),
        ],
    )


def test_licence_transfers_ignore_null_token_holders(spark, tmp_path):
    holders = [
        "Alfa İlaç",
        "N/A",
        "Alfa İlaç",
        "ALFA ILAC",
        "Omega Kimya",
        " null ",
        "-",
        "Beta",
    ]
    input_dir = write_licences(tmp_path, *[[("1", "A", holder)] for holder in holders])
    append_rows(input_dir, "price_rows", [])
    append_rows(input_dir, "prescription_rows", [])

    transfers_df = market.licence_transfers(spark, input_dir)

    assert_rows_equal(
        simplify_rows(transfers_df), [(5, "1", "A", "Alfa İlaç", "Omega Kimya")]
    )


def test_price_correction_is_suggested_only_for_missing_decimal_separator(
    spark, tmp_path
):
    prices_by_name = {
        "cut": ["60.50", "10", "10", "10"],
        "lost mark": ["9.41", "955", "9.60"],
        "has cents": ["9.41", "95.50", "9.60"],
        "far off": ["9.41", "58", "9.41"],
        "last": ["9.41", "941"],
    }
    rows = [
        (1, make_timestamp(day), row_idx, name, None, price)
        for row_idx, (name, prices) in enumerate(prices_by_name.items())
        for day, price in enumerate(prices, 1)
    ]
    append_rows(tmp_path, "price_rows", rows)

    outliers_df = products.price_outliers(spark, str(tmp_path))

    assert_rows_equal(
        outliers_df.select("ilac_adi", "suggested_price", "confirmed"),
        [
            ("cut", None, False),
            ("lost mark", Decimal("9.55"), True),
            ("has cents", None, True),
            ("far off", None, True),
            ("last", Decimal("9.41"), False),
        ],
    )
