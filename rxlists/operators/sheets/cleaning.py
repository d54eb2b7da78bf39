"""Clean all editions according to their specs in a single query plan.

The result depends on the order of these steps:

1. Select the mapped columns below the header row.
2. Treat blank cells, error cells and exact null tokens as null. A padded ``" NA "`` is a value.
3. Infer each column's type per edition from all its values, unless the spec pins it to text.
4. Drop rows whose mapped cells are all null. Duplicates and footers are retained.
5. Format each value according to its column type, trimming text.
"""

from collections import defaultdict
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bit_count,
    bit_or,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    expr,
    get,
    inline_outer,
    lit,
    map_from_arrays,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from rxlists.functions.cells import (
    clean_value,
    infer_column_type,
    is_filled,
    to_json_value,
    type_evidence,
)
from rxlists.functions.json_text import json_string
from rxlists.operators.sheets.grid import Grid
from rxlists.operators.sheets.layouts import ACCEPTED_FILTER, read_layouts
from rxlists.sources.scratch import stage_as_parquet
from rxlists.specs import DatasetSpec

ROWS_PER_BLOCK = 8192
MAX_BLOCKS = 16384


class GridCleaner:
    """Builds the DataFrames for each stage of cleaning a grid.

    Args:
        grid: The editions and their specs.
        keep_mixed: In a column that mixes text with numbers or dates, keep non-text cells as
            text. By default they become null.
        store_layouts: Stage ``layouts`` as Parquet, for callers that use more than one stage.
    """

    def __init__(
        self, grid: Grid, keep_mixed: bool = False, store_layouts: bool = False
    ) -> None:
        self.grid = grid
        self.key = grid.key
        self._keep_mixed = keep_mixed
        self._store_layouts = store_layouts

    @cached_property
    def layouts(self) -> DataFrame:
        """The result of ``read_layouts``."""
        layouts = read_layouts(self.grid)
        return stage_as_parquet(layouts) if self._store_layouts else layouts

    def typed_layouts(self) -> DataFrame:
        """Return the accepted layouts with inferred types and statistics added to ``columns``.

        Each entry gains ``column_type``, ``n_values``, ``n_nulls`` and ``n_mixed`` (the number of
        non-text values in a ``string`` column). Missing rows up to the sheet's last row count as
        nulls.
        """
        stats = struct(
            bit_or("evidence").alias("evidence"),
            F.sum(bit_count("valued")).alias("n_values"),
            F.sum(bit_count("not_text")).alias("n_not_text"),
        )
        stats_by_position = (
            self._stripes()
            .groupBy(*self.key, "col_idx")
            .agg(stats.alias("found"))
            .groupBy(*self.key)
            .agg(
                map_from_entries(collect_list(struct("col_idx", "found"))).alias(
                    "found"
                )
            )
        )
        accepted = self.layouts.filter(ACCEPTED_FILTER).join(
            stats_by_position, self.key, "left"
        )
        return accepted.withColumn(
            "columns", transform("columns", _with_column_type)
        ).drop("found")

    def row_counts(self) -> DataFrame:
        """Count non-blank (``rows_read``) and retained (``n_rows``) rows per accepted edition."""
        positions = col("columns.col_idx").alias("positions")
        counts = (
            self.with_layout(_with_row_block(self._stripes()), self.layouts, positions)
            .withColumn(
                "kept", expr("IF(array_contains(positions, col_idx), valued, 0)")
            )
            .groupBy(*self.key, "block", "row_idx")
            .agg(bit_or("filled").alias("filled"), bit_or("kept").alias("kept"))
            .groupBy(*self.key)
            .agg(
                F.sum(bit_count("filled")).alias("rows_read"),
                F.sum(bit_count("kept")).alias("n_rows"),
            )
        )
        accepted = self.layouts.filter(ACCEPTED_FILTER).select(self.key)
        return accepted.join(counts, self.key, "left").fillna(
            0, ["rows_read", "n_rows"]
        )

    def cells(self) -> DataFrame:
        """Return the source ``cell`` and cleaned ``value`` per retained row and mapped column."""
        exploded = self._kept_rows().select(
            *self.key, "row_idx", "cells", inline_outer("columns")
        )
        return exploded.selectExpr(
            *self.key,
            "row_idx",
            "name AS column_name",
            "column_type",
            "n_mixed",
            "get(cells, col_idx) AS cell",
        ).withColumn("value", self._value(col("cell"), col("column_type")))

    def records(self) -> DataFrame:
        """Return each retained row with its edition's ``columns`` and ``values`` in that order."""
        mapped_cells = transform(
            "columns.col_idx", lambda col_idx: get("cells", col_idx)
        )
        values = zip_with(mapped_cells, "columns.column_type", self._value)
        return self._kept_rows().select(
            *self.key, "row_idx", "columns", values.alias("values")
        )

    def lines(self, *extra_cols: Column) -> DataFrame:
        """Serialize each row of ``records`` as a JSON ``line``, also selecting ``extra_cols``."""
        n_mixed = aggregate(
            "columns.n_mixed", lit(0).cast("bigint"), lambda acc, x: acc + x
        )
        return self.records().select(
            *self.key,
            "row_idx",
            _build_json_line().alias("line"),
            n_mixed.alias("n_mixed"),
            *extra_cols,
        )

    def outcomes(self, lines: DataFrame) -> DataFrame:
        """Return the status per edition and spec: ``written``, or a rejection with its ``reason``.

        ``n_rows`` counts an accepted edition's ``lines``, and ``n_mixed`` counts the numbers and
        dates in its mixed-type columns.
        """
        counts = lines.groupBy(*self.key).agg(
            count("*").alias("n_rows"), F.max("n_mixed").alias("n_mixed")
        )
        is_accepted = expr(ACCEPTED_FILTER)
        return self.layouts.join(counts, self.key, "left").select(
            *self.key,
            when(is_accepted, "written").otherwise(col("status")).alias("status"),
            "reason",
            *[when(is_accepted, zeroifnull(c)).alias(c) for c in ("n_rows", "n_mixed")],
        )

    def distinct_rows(self) -> DataFrame:
        """Return the data rows with their ``block``, deduplicated by grid key and ``row_idx``.

        Deduplication uses the same partitioning as the join in ``with_layout``, so the two share
        a single shuffle.
        """
        rows = _with_row_block(self.grid.data_rows())
        if not self.grid.has_copies:
            return rows
        return rows.repartition(*self.key, "block").dropDuplicates(
            [*self.key, "block", "row_idx"]
        )

    def with_layout(
        self, rows: DataFrame, layouts: DataFrame, *cols: Column | str
    ) -> DataFrame:
        """Filter ``rows`` to those with an accepted layout and add ``cols`` from that layout.

        The join key includes the ``block`` of ``row_idx`` to spread large editions over many tasks.
        """
        last_block = expr(f"least(last_row div {ROWS_PER_BLOCK}, {MAX_BLOCKS - 1})")
        blocks = explode(sequence(lit(0), last_block)).alias("block")
        block_layouts = layouts.filter(ACCEPTED_FILTER).select(*self.key, *cols, blocks)
        return rows.join(block_layouts.hint("shuffle_hash"), [*self.key, "block"])

    def is_null_token(self, text: Column) -> Column:
        """Check whether the text is a null token for the row's ``dataset``."""
        datasets_by_tokens = defaultdict(list)
        for spec in self.grid.specs:
            datasets_by_tokens[spec.null_tokens].append(spec.dataset)
        conditions = [
            text.isin(*tokens) & col("dataset").isin(datasets_by_tokens[tokens])
            for tokens in datasets_by_tokens
        ]
        return reduce(or_, conditions)

    def has_value(self, cell: Column) -> Column:
        """Check that the cell is not blank, an error or a null token."""
        return (
            is_filled(cell)
            & (cell["kind"] != "error")
            & ~self.is_null_token(cell["text"])
        )

    def _value(self, cell: Column, type_name: Column) -> Column:
        return when(
            self.has_value(cell), clean_value(cell, type_name, self._keep_mixed)
        )

    def _kept_rows(self) -> DataFrame:
        rows = self.with_layout(self.distinct_rows(), self.typed_layouts(), "columns")
        has_any_value = exists(
            "columns.col_idx", lambda idx: self.has_value(get("cells", idx))
        )
        return rows.filter(has_any_value)

    def _stripes(self) -> DataFrame:
        """Aggregate each column into type evidence and row bitmaps, in stripes of 64 rows.

        Setting a bit is idempotent, so row counts are exact even when rows were loaded twice,
        without shuffling the rows to deduplicate them.
        """
        cell = col("cell")
        row_bit = expr("shiftleft(1L, int(row_idx % 64))")
        value_bit = when(col("evidence").isNotNull(), row_bit)
        rows = self.grid.data_rows()
        cells = rows.select(
            *self.key, "row_idx", posexplode("cells").alias("col_idx", "cell")
        )
        return (
            cells.filter(is_filled(cell))
            .withColumn("evidence", when(self.has_value(cell), type_evidence(cell)))
            .groupBy(
                *self.key, "col_idx", expr("row_idx - row_idx % 64").alias("row_idx")
            )
            .agg(
                bit_or("evidence").alias("evidence"),
                bit_or(row_bit).alias("filled"),
                bit_or(value_bit).alias("valued"),
                bit_or(when(cell["kind"] != "text", value_bit)).alias("not_text"),
            )
        )


def build_value_map() -> Column:
    """Convert a ``GridCleaner.records`` row to a map from column name to value."""
    return map_from_arrays("columns.name", "values")


def build_value_columns(spec: DatasetSpec) -> list[Column]:
    """Extract each mapped column from ``GridCleaner.records``, or null if the edition lacks it."""
    record = build_value_map()
    return [record[name].alias(name) for name in spec.names]


def _with_row_block(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "block", expr(f"row_idx div {ROWS_PER_BLOCK} % {MAX_BLOCKS}")
    )


def _build_json_line() -> Column:
    """Serialize a ``GridCleaner.records`` row as compact, typed JSON with explicit nulls."""

    def format_field(entry: Column, value: Column) -> Column:
        return concat(
            entry["json_key"], lit(":"), to_json_value(value, entry["column_type"])
        )

    fields = array_join(zip_with("columns", "values", format_field), ",")
    return concat(lit("{"), fields, lit("}"))


def _with_column_type(entry: Column) -> Column:
    stats = col("found")[entry["col_idx"]]
    n_values = zeroifnull(stats["n_values"])
    n_nulls = col("last_row") - col("header_row") - n_values
    type_name = infer_column_type(entry["pinned"], stats["evidence"], n_nulls)
    return struct(
        *[entry[field].alias(field) for field in ("name", "header", "col_idx")],
        json_string(entry["name"]).alias("json_key"),
        type_name.alias("column_type"),
        n_values.alias("n_values"),
        n_nulls.alias("n_nulls"),
        zeroifnull(when(type_name == "string", stats["n_not_text"])).alias("n_mixed"),
    )
