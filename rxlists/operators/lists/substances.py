"""Parse the two substance lists from JSON Lines and compare them with the local market."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count_distinct, explode, expr, when

from rxlists.functions.json_text import (
    is_single_object,
    parse_object,
    get_string_field,
    get_integer_field,
)
from rxlists.functions.substances import split_substances
from rxlists.functions.text import fold, strip, strip_or_null
from rxlists.operators.lists.editions import filter_barcoded_rows, filter_latest_edition

ACTIVE_FILTER = "dataset = 'active_substances'"
FOREIGN_FILTER = "dataset = 'foreign_substances'"

_TEXT_FIELDS = ["hastalik_tani", "kisitlama", "farmasotik_form"]
_JSON_FIELDS = [
    "etkin_madde_adi",
    "etkin_madde",
    "basvuru_dosyasi_sayisi",
    *_TEXT_FIELDS,
]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add each line's ``status`` (``ok``, ``blank`` or ``corrupt``) and, if ok, its parsed fields.

    Old and new layouts are normalized to one schema. A value of the wrong type becomes null
    without marking its line as corrupt.
    """
    line, parsed = col("line"), col("parsed")
    status = (
        when(strip(line) == "", "blank")
        .when(is_single_object(line, parsed), "ok")
        .otherwise("corrupt")
    )
    substance = when(
        expr(ACTIVE_FILTER), get_string_field(parsed, "etkin_madde_adi")
    ).otherwise(get_string_field(parsed, "etkin_madde"))
    return (
        lines.withColumn("parsed", parse_object(line, _JSON_FIELDS))
        .withColumn("status", status)
        .withColumn("parsed", when(col("status") == "ok", parsed))
        .select(
            *lines.columns,
            "status",
            strip_or_null(substance).alias("substance"),
            get_integer_field(parsed, "basvuru_dosyasi_sayisi").alias("n_files"),
            *[
                strip_or_null(get_string_field(parsed, key)).alias(key)
                for key in _TEXT_FIELDS
            ],
        )
    )


def measure_coverage(lines: DataFrame, licence_rows: DataFrame) -> DataFrame:
    """Report whether each substance a site sources from abroad is licensed or listed at that site.

    Only the latest editions are used. Names are compared after folding, so alternative spellings
    don't match; see ``alignment`` for those.
    """
    latest = parse_lines(
        filter_latest_edition(lines, ["site_id", "dataset"], position="line_no")
    )
    substances = latest.groupBy("site_id", fold("substance").alias("substance")).agg(
        bool_or(expr(FOREIGN_FILTER) & (fold("substance") != "")).alias("is_foreign"),
        bool_or(expr(ACTIVE_FILTER)).alias("in_substance_list"),
    )
    products = filter_barcoded_rows(
        filter_latest_edition(licence_rows).select("site_id", "barkod", "etkin_madde")
    )
    licence_counts = (
        products.withColumn("substance", explode(split_substances("etkin_madde")))
        .groupBy("site_id", "substance")
        .agg(count_distinct("barkod").alias("n_licensed"))
    )
    coverage = substances.filter("is_foreign").join(
        licence_counts, ["site_id", "substance"], "left"
    )
    return coverage.fillna(0).select(
        "site_id", "substance", "n_licensed", "in_substance_list"
    )
