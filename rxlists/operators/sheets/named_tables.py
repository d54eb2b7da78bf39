"""Cleaning steps for tables with named columns, such as CSV or Parquet exports.

Each step takes and returns a DataFrame, so steps can be chained with ``DataFrame.transform``.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, count_if, lit, struct, when

from rxlists.functions.binding import column, quote_identifier
from rxlists.functions.cells import infer_column_type, type_evidence
from rxlists.functions.text import strip
from rxlists.specs import NULL_TOKENS, DatasetSpec


class LayoutError(ValueError):
    """Raised when a table's columns don't match its spec."""


def clean_table(table: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Clean a table whose column names are raw sheet headers."""
    mapped = rename_columns(select_present_columns(table, spec), spec)
    pinned_cols = [entry.name for entry in spec.column_map if entry.pinned]
    cols_to_infer = [name for name in mapped.columns if name not in pinned_cols]
    return (
        mapped.transform(pin_string_types, pinned_cols)
        .transform(nullify_tokens, spec.null_tokens)
        .transform(infer_number_types, cols_to_infer)
        .transform(drop_empty_rows, mapped.columns)
        .transform(strip_text)
    )


def select_present_columns(table: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Select the mapped columns that exist, in spec order, aliased to their normalized headers.

    For exact duplicate names, the leftmost is used. Raises ``LayoutError`` if no mapped column
    exists, or if one has multiple spellings.
    """
    raw_headers = table.columns
    selected_cols = []
    for header in spec.headers:
        spellings = {raw for raw in raw_headers if raw.strip().upper() == header}
        if len(spellings) > 1:
            raise LayoutError(f"the columns {sorted(spellings)} all match {header!r}")
        selected_cols += [
            col(f"_{raw_headers.index(raw)}").alias(header) for raw in spellings
        ]
    if not selected_cols:
        raise LayoutError(
            f"none of the columns of {spec.dataset!r} is among {raw_headers}"
        )
    return table.toDF(*[f"_{position}" for position in range(len(raw_headers))]).select(
        *selected_cols
    )


def rename_columns(table: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Rename normalized headers to the spec's output names."""
    name_by_header = dict(zip(spec.headers, spec.names))
    return table.toDF(*[name_by_header.get(header, header) for header in table.columns])


def pin_string_types(table: DataFrame, names: Iterable[str]) -> DataFrame:
    """Cast the given columns to string, skipping any that are missing."""
    return table.withColumns(
        {n: column(n).cast("string") for n in names if n in table.columns}
    )


def nullify_tokens(table: DataFrame, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Replace values that exactly match a null token with null in every string column."""

    def null_if_token(text: Column) -> Column:
        return when(~text.isin(*tokens), text)

    return table.withColumns(
        {name: null_if_token(column(name)) for name in get_string_columns(table)}
    )


def infer_number_types(table: DataFrame, names: Iterable[str]) -> DataFrame:
    """Cast the given string columns that contain only numbers, using the sheet inference rules.

    The schema depends on the data, so this runs one aggregation over the table.
    """
    names = [name for name in names if name in get_string_columns(table)]
    if not names:
        return table

    def infer_type(text: Column) -> Column:
        cell = struct(lit("text").alias("kind"), text.alias("text"))
        type_flags = bit_or(when(text.isNotNull(), type_evidence(cell)))
        return infer_column_type(
            lit(False), type_flags, count_if(text.try_cast("bigint").isNull())
        )

    types = dict(
        zip(names, table.agg(*[infer_type(column(name)) for name in names]).first())
    )
    numeric_cols = [name for name in names if types[name] in ("long", "double")]
    return table.withColumns(
        {name: column(name).cast(types[name]) for name in numeric_cols}
    )


def drop_empty_rows(table: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop rows in which all the given columns are null."""
    return table.dropna("all", subset=[quote_identifier(name) for name in names])


def strip_text(table: DataFrame) -> DataFrame:
    """Strip leading and trailing Unicode whitespace from every string column."""
    return table.withColumns(
        {name: strip(column(name)) for name in get_string_columns(table)}
    )


def get_string_columns(table: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [name for name, type_name in table.dtypes if type_name == "string"]
