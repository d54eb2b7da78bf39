"""Header diagnostics for repairing specs when a publisher changes the layout of a list."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    array_union,
    broadcast,
    col,
    collect_list,
    collect_set,
    exists,
    explode,
    expr,
    inline,
    levenshtein,
    nullifzero,
    rank,
    size,
    struct,
    when,
    zeroifnull,
)

from rxlists.functions.binding import evaluate_once
from rxlists.functions.cells import filled_text
from rxlists.functions.text import fold, fold_or_null, normalize_header, words
from rxlists.operators.common.joins import salted_join
from rxlists.operators.common.ordered import first_row_per_group, scan_in_order
from rxlists.operators.sheets.grid import Grid
from rxlists.operators.sheets.layouts import (
    ACCEPTED_FILTER,
    build_header_cells,
    read_layouts,
)
from rxlists.sources.scratch import materialize


def suggest_headers(grid: Grid, max_distance: int = 2) -> DataFrame:
    """Suggest the closest unmapped header for each mapped column missing from an edition.

    Headers are normalized with ``fold`` and ranked by edit distance. Ties go to the leftmost.
    """
    layouts = read_layouts(grid).select(
        *grid.key, "column_map", build_header_cells().alias("cells")
    )

    def is_missing(entry: Column) -> Column:
        return ~exists("cells.column_name", lambda name: name.eqNullSafe(entry["name"]))

    missing = explode(F.filter("column_map", is_missing)).alias("entry")
    unmapped = inline(F.filter("cells", lambda cell: cell["column_name"].isNull()))
    distance = levenshtein(
        fold_or_null("raw_header"), fold("entry.header"), max_distance
    )
    candidates = (
        layouts.select(*grid.key, "cells", missing)
        .select(*grid.key, "entry", unmapped)
        .withColumns({"column_name": col("entry.name"), "distance": distance})
        .select(*grid.key, "column_name", "col_idx", "raw_header", "distance")
    )
    matches = candidates.filter("distance >= 0")
    return first_row_per_group(
        matches, [*grid.key, "column_name"], ["distance", "col_idx"]
    )


def detect_header_rows(grid: Grid) -> DataFrame:
    """Find the row with the most mapped headers across sheets, for each edition and spec.

    Sheets that belong to another spec of the same workbook are skipped. Ties go to the spec's
    configured sheet, then to the lowest sheet name, then to the topmost row.
    """
    scored = _score_rows(grid)
    is_other_sheet = col("found_sheet") != col("own_sheet")
    best_rows = first_row_per_group(
        scored, grid.key, [-col("score"), is_other_sheet, "found_sheet", "found_row"]
    )
    editions = grid.assignments().join(best_rows, grid.key, "left")
    return editions.select(
        *grid.key,
        "found_sheet",
        "found_row",
        zeroifnull("score").alias("score"),
        expr("found_sheet <=> sheet AND found_row <=> header_row").alias(
            "as_specified"
        ),
    )


def find_candidate_sheets(grid: Grid, min_score: int = 2) -> DataFrame:
    """Find sheets that match at least ``min_score`` headers of a spec that rejected the edition.

    Specs can share headers (e.g. the active and passive lists), so among specs configured for
    different sheets, a sheet is assigned to only one. Specs are ranked by matching headers, then by
    words of the configured sheet name found in the candidate's name, then by whether the configured
    sheet is missing. Remaining ties are flagged ``is_ambiguous``.
    """
    sheet_key = [*grid.edition_key, "found_sheet"]
    rows = _score_rows(grid).filter(col("score") >= min_score)
    candidates = first_row_per_group(
        rows, [*sheet_key, "dataset"], [-col("score"), "found_row"]
    )
    shared_words = F.filter(
        words("own_sheet"), lambda word: fold("found_sheet").contains(word)
    )
    priority = struct("score", "likeness", col("status") == "sheet_missing")
    sheet_window = Window.partitionBy(*sheet_key)
    is_ambiguous = F.min("own_sheet").over(sheet_window) != F.max("own_sheet").over(
        sheet_window
    )
    return (
        candidates.join(read_layouts(grid).select(*grid.key, "status"), grid.key)
        .withColumn("likeness", size(shared_words))
        .withColumn("place", rank().over(sheet_window.orderBy(priority.desc())))
        .filter("place = 1")
        .withColumn("is_ambiguous", is_ambiguous)
        .filter(f"NOT {ACCEPTED_FILTER}")
        .drop("place", "status")
    )


def realign_rejected(grid: Grid, candidates: DataFrame) -> Grid:
    """Build a grid of rejected editions realigned to their detected header rows for cleaning.

    Each spec uses its best unambiguous match from ``find_candidate_sheets``. That sheet is renamed
    to the dataset and shifted so that the header is row 0, and the specs are updated to match.
    """
    key = grid.edition_key
    order = [
        -col("score"),
        -col("likeness"),
        expr("found_sheet != own_sheet"),
        "found_sheet",
    ]
    best_matches = materialize(
        first_row_per_group(candidates.filter("NOT is_ambiguous"), grid.key, order)
    )
    sheets = best_matches.withColumnRenamed("found_sheet", "sheet")
    rows = salted_join(
        grid.rows, sheets, [*key, "sheet"], spread_by=["row_idx"]
    ).selectExpr(*key, "dataset AS sheet", "row_idx - found_row AS row_idx", "cells")
    return replace(
        grid,
        lists=best_matches.selectExpr(
            *key, "dataset AS raw_name", "string(null) AS error"
        ),
        rows=materialize(rows),
        specs=[
            replace(s, raw_name=s.dataset, sheet=s.dataset, header_row=0)
            for s in grid.specs
        ],
    )


def find_header_drift(grid: Grid) -> DataFrame:
    """Find headers ``added``, ``removed`` or ``moved`` since a source's previous accepted edition."""
    editions = scan_in_order(
        read_layouts(grid).filter(ACCEPTED_FILTER).select(*grid.key, "headers"),
        keys=["source_id", "dataset"],
        order=["fetched_at"],
        previous={"old_headers": col("headers")},
    )

    def find_index(headers_col: str) -> Column:
        return (nullifzero(array_position(headers_col, col("header"))) - 1).cast("int")

    old_idx = col("old_col_idx")
    new_idx = col("new_col_idx")
    drift = (
        when(old_idx.isNull(), "added")
        .when(new_idx.isNull(), "removed")
        .otherwise("moved")
    )
    return (
        editions.filter("headers != old_headers")
        .withColumn("header", explode(array_union("old_headers", "headers")))
        .withColumns(
            {
                "old_col_idx": find_index("old_headers"),
                "new_col_idx": find_index("headers"),
            }
        )
        .filter((col("header") != "") & ~old_idx.eqNullSafe(new_idx))
        .select(*grid.key, "header", drift.alias("drift"), old_idx, new_idx)
    )


def _score_rows(grid: Grid) -> DataFrame:
    """Count the distinct spec headers in each matching row, excluding other specs' sheets."""
    specs = grid.spec_table
    sheets_by_list = specs.groupBy("raw_name").agg(
        collect_list(struct("dataset", "sheet")).alias("claims")
    )
    other_sheets = F.filter("claims", lambda entry: entry["dataset"] != col("dataset"))[
        "sheet"
    ]
    expected_headers = specs.join(sheets_by_list, "raw_name").select(
        "dataset",
        col("sheet").alias("own_sheet"),
        other_sheets.alias("other_sheets"),
        explode("column_map.header").alias("header"),
    )
    cells = grid.rows.select("*", explode("cells").alias("cell"))
    matches = (
        cells.withColumn(
            "header", evaluate_once(normalize_header(filled_text(col("cell"))))
        )
        .join(broadcast(expected_headers), "header")
        .filter(~array_contains("other_sheets", col("sheet")))
        .withColumnsRenamed({"sheet": "found_sheet", "row_idx": "found_row"})
    )
    return matches.groupBy(*grid.key, "own_sheet", "found_sheet", "found_row").agg(
        size(collect_set("header")).alias("score")
    )
