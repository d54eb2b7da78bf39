"""Column-level data quality checks: inferred types, profiles and values lost during cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    get,
    inline_outer,
    length,
    min_by,
    posexplode,
    struct,
    when,
)

from rxlists.functions.cells import is_filled
from rxlists.functions.text import strip
from rxlists.operators.common.joins import salted_join
from rxlists.operators.sheets.cleaning import GridCleaner
from rxlists.sources.scratch import materialize

CELL_OUTCOMES = ("blank", "error", "token", "mixed", "emptied", "stripped", "intact")


def get_cells_with_headers(cleaner: GridCleaner) -> DataFrame:
    """Return the non-blank data cells of accepted editions, each with its ``raw_header``."""
    rows = cleaner.with_layout(cleaner.distinct_rows(), cleaner.layouts, "raw_headers")
    cells = rows.select("*", posexplode("cells").alias("col_idx", "cell"))
    raw_header = get("raw_headers", "col_idx").alias("raw_header")
    return cells.filter(is_filled(col("cell"))).select(
        *cleaner.key, "row_idx", "col_idx", raw_header, "cell.kind", "cell.text"
    )


def list_column_types(cleaner: GridCleaner) -> DataFrame:
    """List the type, value count and null count of each mapped column per accepted edition."""
    columns = cleaner.typed_layouts().select(*cleaner.key, inline_outer("columns"))
    return columns.selectExpr(
        *cleaner.key, "name AS column_name", "column_type", "n_values", "n_nulls"
    )


def count_pinned_cells(cleaner: GridCleaner) -> DataFrame:
    """Count all values and those with leading zeros, per column pinned to text and cell kind."""
    cells = cleaner.cells().filter("column_type = 'pinned' AND value IS NOT NULL")
    return cells.groupBy("dataset", "column_name", "cell.kind").agg(
        F.count("*").alias("n_values"),
        count_if(col("value").rlike(r"\A0[0-9]")).alias("n_leading_zeros"),
    )


def audit_cells(cleaner: GridCleaner) -> DataFrame:
    """Count cells in retained rows per output column, by their first match in ``CELL_OUTCOMES``."""
    cell = col("cell")
    is_text = cell["kind"] == "text"
    outcome = (
        when(~is_filled(cell), "blank")
        .when(cell["kind"] == "error", "error")
        .when(cleaner.is_null_token(cell["text"]), "token")
        .when(~is_text & (col("column_type") == "string"), "mixed")
        .when(is_text & (strip(cell["text"]) == ""), "emptied")
        .when(is_text & (strip(cell["text"]) != cell["text"]), "stripped")
        .otherwise("intact")
    )
    outcomes = cleaner.cells().select("dataset", "column_name", outcome.alias("fate"))
    return outcomes.groupBy("dataset", "column_name").agg(
        F.count("*").alias("n_cells"),
        *[count_if(col("fate") == name).alias(f"n_{name}") for name in CELL_OUTCOMES],
    )


def find_mixed_type_losses(cleaner: GridCleaner) -> DataFrame:
    """Find the numbers and dates that are set to null because their column has mixed types.

    ``first_text_row`` is the row of the column's first text value, which is often a single note
    that caused the loss.
    """
    column_key = [*cleaner.key, "column_name"]
    is_text = col("cell.kind") == "text"
    values = materialize(
        cleaner.cells()
        .filter((col("n_mixed") > 0) & cleaner.has_value(col("cell")))
        .select(
            *column_key,
            "row_idx",
            "cell.kind",
            when(~is_text, col("cell.text")).alias("lost"),
        )
    )
    first_text_rows = (
        values.filter("kind = 'text'")
        .groupBy(*column_key)
        .agg(F.min("row_idx").alias("first"))
    )
    losses = salted_join(
        values.filter("kind != 'text'"),
        first_text_rows,
        column_key,
        ["row_idx"],
        "left",
    )
    return losses.selectExpr(
        *cleaner.key,
        "row_idx",
        "column_name",
        "kind",
        "lost AS lost_text",
        "first AS first_text_row",
    )


def profile_columns(cleaner: GridCleaner) -> DataFrame:
    """Compute null, empty and distinct counts, maximum length and mode for each source's columns.

    Values are pre-aggregated into counts to reduce skewed values or sources before the shuffle.
    """
    column_key = ["source_id", "dataset", "column_name"]
    value, count = col("value"), col("count")
    is_non_empty = value != ""
    sort_key = when(is_non_empty, struct(-count, value))
    frequencies = cleaner.cells().groupBy(*column_key, "value").count()
    return frequencies.groupBy(*column_key).agg(
        F.sum(count).alias("n_rows"),
        F.sum(when(value.isNull(), count).otherwise(0)).alias("n_null"),
        F.sum(when(value == "", count).otherwise(0)).alias("n_empty"),
        count_if(is_non_empty).alias("n_distinct"),
        F.max(when(is_non_empty, length(value))).alias("max_length"),
        min_by(value, sort_key).alias("top_value"),
        F.max(when(is_non_empty, count).otherwise(0)).alias("top_count"),
    )
