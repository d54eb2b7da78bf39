"""Find each edition's header, validate it against the spec, and accept or reject the edition.

Column order varies between editions, so positions are resolved once per edition rather than
per row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_position,
    col,
    count,
    exists,
    expr,
    first,
    format_string,
    get,
    inline,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from rxlists.functions.binding import evaluate_once
from rxlists.functions.cells import filled_text, is_filled
from rxlists.functions.text import normalize_header
from rxlists.operators.sheets.grid import Grid
from rxlists.sources.scratch import materialize

ACCEPTED_FILTER = "status = 'accepted'"


def read_layouts(grid: Grid) -> DataFrame:
    """Return one row per edition and spec, with the spec's fields and the following columns:

    - ``status``: ``accepted``, ``sheet_missing``, ``no_columns`` or ``error``, and the ``reason``;
    - ``raw_headers`` and ``headers``: the original and normalized header row, by position;
    - ``columns``: the ``column_map`` entries present in the sheet, with their ``col_idx``;
    - ``last_row``: the sheet's last row with a non-blank cell.

    For exact duplicate headers, the leftmost is used. Two spellings of one mapped header are an
    error because the match is ambiguous.
    """
    indexed_columns = transform(
        "column_map",
        lambda entry: entry.withField("col_idx", _find_header_index(entry)),
    )
    sheet_summaries = (
        materialize(_summarize_sheets(grid))
        if grid.is_archive
        else _summarize_sheets(grid)
    )
    return (
        grid.assignments(seen=sheet_summaries)
        .join(sheet_summaries, grid.key, "left")
        .withColumn("headers", transform("raw_headers", normalize_header))
        .withColumn(
            "columns", F.filter(indexed_columns, lambda entry: entry["col_idx"] >= 0)
        )
        .withColumn("verdict", evaluate_once(_build_validation_result()))
        .select("*", "verdict.*")
        .drop("verdict", "has_sheet", "error")
    )


def list_validation_results(grid: Grid) -> DataFrame:
    """Return the validation status and matched column count for each edition and spec."""
    n_matched = when(expr(ACCEPTED_FILTER), size("columns")).otherwise(0)
    return read_layouts(grid).select(*grid.key, "status", n_matched.alias("n_matched"))


def build_header_cells() -> Column:
    """Build an array of structs describing a layout's non-blank headers.

    Each has ``col_idx``, ``raw_header``, ``header`` and the mapped output ``column_name``, if any.
    """

    def build_header_cell(raw_header: Column, col_idx: Column) -> Column:
        header = get("headers", col_idx)
        is_leftmost = array_position("raw_headers", raw_header) == col_idx + 1
        name = get("column_map.name", array_position("column_map.header", header) - 1)
        return struct(
            col_idx.alias("col_idx"),
            raw_header.alias("raw_header"),
            header.alias("header"),
            when(is_leftmost, name).alias("column_name"),
        )

    header_cells = transform("raw_headers", build_header_cell)
    return F.filter(header_cells, lambda cell: cell["raw_header"].isNotNull())


def list_headers(grid: Grid) -> DataFrame:
    """Return one row per non-blank header of each edition and spec, including rejected editions."""
    return read_layouts(grid).select(*grid.key, inline(build_header_cells()))


def list_present_columns(grid: Grid) -> DataFrame:
    """Return the mapped columns in each accepted edition, with their sheet and output positions."""
    accepted = read_layouts(grid).filter(ACCEPTED_FILTER)
    columns = accepted.select(
        *grid.key, posexplode("columns").alias("output_idx", "entry")
    )
    return columns.selectExpr(
        *grid.key, "entry.name AS column_name", "entry.col_idx", "output_idx"
    )


def count_renames(grid: Grid) -> DataFrame:
    """Count the accepted editions that use each mapping from raw header to output column."""
    headers = (
        read_layouts(grid)
        .filter(ACCEPTED_FILTER)
        .select("dataset", inline(build_header_cells()))
    )
    return (
        headers.filter("column_name IS NOT NULL")
        .groupBy("dataset", "raw_header", "column_name")
        .agg(count("*").alias("n_editions"))
    )


def _summarize_sheets(grid: Grid) -> DataFrame:
    """Aggregate each sheet to its header and last non-blank row index. Duplicates have no effect.

    An edition's sheets that match no spec yield one row with a null dataset, so no edition is lost.
    """
    row_idx = col("row_idx")
    rows = grid.rows.join(grid.spec_table, "sheet", "left").select(
        *grid.key,
        when(exists("cells", is_filled), row_idx).alias("filled_row"),
        when(row_idx == col("header_row"), transform("cells", filled_text)).alias(
            "texts"
        ),
    )
    return rows.groupBy(*grid.key).agg(
        lit(True).alias("has_sheet"),
        F.max("filled_row").alias("last_row"),
        first("texts", ignorenulls=True).alias("raw_headers"),
    )


def _find_header_index(entry: Column) -> Column:
    return (array_position("headers", entry["header"]) - 1).cast("int")


def _build_validation_result() -> Column:
    def build_result(status: str, reason: Column | str | None) -> Column:
        return struct(
            lit(status).alias("status"), lit(reason).cast("string").alias("reason")
        )

    def is_mapped(_raw_header: Column, col_idx: Column) -> Column:
        return array_contains("column_map.header", get("headers", col_idx))

    n_spellings = size(array_distinct(F.filter("raw_headers", is_mapped)))
    last_row = col("last_row")
    missing_sheet_reason = format_string(
        "the workbook has no sheet named '%s'", "sheet"
    )
    return (
        when(col("error").isNotNull(), build_result("error", col("error")))
        .when(
            col("has_sheet").isNull(),
            build_result("sheet_missing", missing_sheet_reason),
        )
        .when(last_row.isNull(), build_result("no_columns", "the sheet is empty"))
        .when(
            last_row < col("header_row"),
            build_result("error", "the sheet ends above its header"),
        )
        .when(
            n_spellings > size("columns"),
            build_result("error", "two headers match one column"),
        )
        .when(size("columns") > 0, build_result("accepted", None))
        .otherwise(build_result("no_columns", "the header row has no mapped header"))
    )
