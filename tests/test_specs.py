"""Tests for dataset specs and for cleaning tables that already have column names."""

from dataclasses import asdict

import pytest

from rxlists.operators.sheets.named_tables import LayoutError, clean_table
from rxlists.sources.tables import read_specs, read_table
from rxlists.specs import ColumnSpec, DatasetSpec, SpecError, parse_specs
from rxlists.standard_lists import STANDARD_SPECS, standard_catalog
from tests.support.tables import assert_rows_equal

COLUMNS = (
    ColumnSpec("Barkod", "barcode", pinned=True),
    ColumnSpec("İLAÇ ADI", "drug.name"),
    ColumnSpec("ADET", "count"),
    ColumnSpec("FİRMA", "company"),
)
SPEC = DatasetSpec("stock", "stock.xlsx", "Sheet1", 0, "stock.jsonl", COLUMNS)


def test_standard_specs_match_sample_specs(spark, sample_dir):
    assert read_specs(spark, sample_dir) == list(STANDARD_SPECS)


def test_build_standard_catalog_fills_missing_columns(spark, sample_dir):
    catalog_df = read_table(spark, sample_dir, "source_catalog")

    completed_df = standard_catalog(catalog_df.drop("ordinal", "raw_name"))

    assert_rows_equal(completed_df.select(catalog_df.columns), catalog_df.collect())
    price_sources_df = standard_catalog(catalog_df.drop("page_path")).filter(
        "source_name = 'Fiyat_Listesi'"
    )
    assert_rows_equal(
        price_sources_df.select("page_path").distinct(), [("/dinamikmodul/100",)]
    )


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"sheet": None}, "lacks sheet"),
        ({"column_map": []}, "lacks column_map"),
        ({"header_row": -1}, "header_row"),
        ({"output_name": "../elsewhere"}, "plain file name"),
        ({"column_map": [{"header": "A"}]}, "a header and a name"),
        (
            {
                "column_map": [
                    {"header": "a", "name": "x"},
                    {"header": "A", "name": "y"},
                ]
            },
            "repeats",
        ),
        ({"dataset": "other"}, "share"),
    ],
)
def test_parse_specs_rejects_invalid_specs(change, complaint):
    with pytest.raises(SpecError, match=complaint):
        parse_specs([asdict(SPEC), asdict(SPEC) | change])


def test_clean_table(spark):
    rows = [
        ("007", "\xa0Parol\n", 12, "second", "x"),
        ("N/A", " NA ", None, "second", "x"),
        (None, "NA", None, "second", "only unmapped"),
        (None, " ", None, None, None),
    ]
    df = spark.createDataFrame(rows, "a string, b string, c bigint, d string, e string")

    cleaned_df = clean_table(
        df.toDF("adet", " İlaç Adı\n", "BARKOD", "adet", "Firma"), SPEC
    )

    assert cleaned_df.dtypes == [
        ("barcode", "string"),
        ("drug.name", "string"),
        ("count", "double"),
    ]
    assert_rows_equal(
        cleaned_df, [("12", "Parol", 7.0), (None, "NA", None), (None, "", None)]
    )


def test_integer_columns_without_nulls_are_bigint_unless_pinned(spark):
    df = spark.createDataFrame([("007", "007")], ["ADET", "BARKOD"])

    cleaned_df = clean_table(df, SPEC)

    assert cleaned_df.dtypes == [("barcode", "string"), ("count", "bigint")]
    assert_rows_equal(cleaned_df, [("007", 7)])


@pytest.mark.parametrize("names", [["x", "y"], ["Barkod", "BARKOD"]])
def test_clean_table_rejects_incompatible_layouts(spark, names):
    with pytest.raises(LayoutError):
        clean_table(spark.sql("SELECT 1, 2").toDF(*names), SPEC)
