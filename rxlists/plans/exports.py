"""Jobs that load and clean the lists exported by legacy tools with named columns."""

from pyspark.sql import DataFrame, SparkSession

from rxlists.functions import json_text
from rxlists.operators.lists import licences, prices, substances
from rxlists.operators.lists.editions import EDITION_KEY
from rxlists.operators.sheets import named_tables
from rxlists.sources.scratch import materialize, new_scratch_path
from rxlists.sources.tables import read_specs, read_table, write_table
from rxlists.specs import find_spec


def clean_named_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace null tokens, drop empty rows and trim strings in the exported licence list."""
    spec = find_spec(read_specs(spark, data_dir), "licensed_products")
    rows = read_table(spark, data_dir, "licence_rows")
    return (
        rows.transform(named_tables.nullify_tokens, spec.null_tokens)
        .transform(named_tables.drop_empty_rows, named_tables.get_string_columns(rows))
        .transform(named_tables.strip_text)
    )


def null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace null tokens with nulls in the exported price list."""
    spec = find_spec(read_specs(spark, data_dir), "drug_prices")
    return named_tables.nullify_tokens(
        read_table(spark, data_dir, "price_rows"), spec.null_tokens
    )


def drop_empty_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop empty rows from the exported e-prescription list."""
    rows = read_table(spark, data_dir, "prescription_rows")
    return named_tables.drop_empty_rows(rows, named_tables.get_string_columns(rows))


def strip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim Unicode whitespace from every string column of the exported e-prescription list."""
    return named_tables.strip_text(read_table(spark, data_dir, "prescription_rows"))


def json_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the valid licence rows as JSON, with explicit nulls and epoch-millisecond dates."""
    valid_rows = licences.cast_valid_licences(
        licences.validate_licences(read_table(spark, data_dir, "licence_rows"))
    )
    key_cols = [*EDITION_KEY, "row_idx"]
    fields = [field for field in valid_rows.schema if field.name not in key_cols]
    return valid_rows.select(*key_cols, json_text.json_record(fields).alias("line"))


def jsonl_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the substance lists' JSON Lines with a common schema, quarantining corrupt records.

    Writes valid records to ``<out_dir>/substances``, and corrupt ones with their raw text to
    ``<out_dir>/quarantine/substance_lines``.
    """
    out_dir = out_dir or new_scratch_path(spark)
    lines = read_table(spark, data_dir, "substance_lines").distinct()
    parsed = materialize(substances.parse_lines(lines))
    write_table(
        parsed.filter("status = 'ok'").drop("line", "status"), f"{out_dir}/substances"
    )
    corrupt = parsed.filter("status = 'corrupt'").select(lines.columns)
    write_table(corrupt, f"{out_dir}/quarantine/substance_lines")
    return parsed.drop("line")


def licence_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate barcodes and ATC codes, parse licence dates, and quarantine invalid rows.

    Writes valid rows to ``<out_dir>/licences``, and invalid ones with their raw values and failed
    checks to ``<out_dir>/quarantine/licence_rows``.
    """
    out_dir = out_dir or new_scratch_path(spark)
    rows = read_table(spark, data_dir, "licence_rows")
    validated = materialize(licences.validate_licences(rows))
    write_table(licences.cast_valid_licences(validated), f"{out_dir}/licences")
    invalid_rows = validated.filter("NOT valid").select(*rows.columns, "failed_checks")
    write_table(invalid_rows, f"{out_dir}/quarantine/licence_rows")
    return validated.select(
        *EDITION_KEY, "row_idx", "barcode_ok", "atc_ok", "licence_date", "valid"
    )


def price_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse price strings into numbers, accepting a comma or period as the decimal separator."""
    return prices.parse_prices(read_table(spark, data_dir, "price_rows"))
