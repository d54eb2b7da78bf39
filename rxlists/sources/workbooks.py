"""Decode workbooks in parallel from a DataFrame of their binary content."""

import sys
from collections import deque
from collections.abc import Callable, Collection, Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, posexplode_outer
from pyspark.sql.types import StructType

from rxlists.sources import xlsx
from rxlists.sources.tables import CELLS_TYPE

# Pickle the decoder by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(xlsx)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target number of decoded cells per Arrow output batch.
CELLS_PER_BATCH = 100_000

# Maximum number of batches a task buffers per workbook while validating that it is fully readable.
MAX_BUFFERED_BATCHES = 10

_DECODED_SCHEMA = f"sheet string, row_idx bigint, cells {CELLS_TYPE}, error string"
_DECODED_ARROW_TYPES = {
    "sheet": pa.string(),
    "row_idx": pa.int64(),
    "cells": pa.list_(pa.struct({"kind": pa.string(), "text": pa.string()})),
    "error": pa.string(),
}

_DecodedRow = tuple[str | None, int | None, list[xlsx.Cell | None], str | None]


def decode_workbooks(
    workbooks_df: DataFrame,
    sheets: Collection[str] | None = None,
    check_other_sheets: bool = False,
    cells_per_batch: int = CELLS_PER_BATCH,
) -> DataFrame:
    """Replace the ``content`` column with ``sheet``, ``row_idx``, ``cells`` and ``error``.

    Each workbook produces one status row with a null ``sheet``. If the workbook can't be fully
    read, that row holds the ``error`` and no other rows are emitted. Otherwise the sheet rows
    follow; an empty sheet produces one row with no cells.

    ``sheets`` restricts the output to the named sheets. Other sheets are only parsed if
    ``check_other_sheets`` is set, in which case any corrupt sheet marks the workbook unreadable.
    """
    passthrough_fields = [
        field for field in workbooks_df.schema if field.name != "content"
    ]
    schema = StructType(passthrough_fields + StructType.fromDDL(_DECODED_SCHEMA).fields)
    read_rows = partial(
        _iter_sheet_rows, sheets=sheets, check_other_sheets=check_other_sheets
    )
    max_buffered_cells = cells_per_batch * MAX_BUFFERED_BATCHES

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            metadata = batch.drop_columns("content")
            workbook_indices, rows, n_cells = [], [], 0
            for workbook_idx, content in enumerate(batch["content"]):
                for row in _read_rows_or_error(
                    partial(read_rows, content.as_py()), max_buffered_cells
                ):
                    workbook_indices.append(workbook_idx)
                    rows.append(row)
                    n_cells += len(row[2]) + 1
                    if n_cells >= cells_per_batch:
                        yield _to_batch(metadata.take(workbook_indices), rows)
                        workbook_indices, rows, n_cells = [], [], 0
            if rows:
                yield _to_batch(metadata.take(workbook_indices), rows)

    return workbooks_df.mapInArrow(decode_batches, schema)


def scan_cells(
    workbooks_df: DataFrame, key: str = "file_id", sheets: Collection[str] | None = None
) -> DataFrame:
    """Return one row per non-blank cell, and one of kind ``unreadable`` per corrupt workbook."""
    cells_df = decode_workbooks(workbooks_df.select(key, "content"), sheets).select(
        "*", posexplode_outer("cells").alias("col_idx", "cell")
    )
    return cells_df.filter(col("cell").isNotNull() | col("error").isNotNull()).select(
        key,
        coalesce("sheet", lit("")).alias("sheet"),
        coalesce("row_idx", lit(-1)).alias("row_idx"),
        coalesce("col_idx", lit(-1)).alias("col_idx"),
        coalesce("cell.kind", lit("unreadable")).alias("kind"),
        "cell.text",
    )


def _iter_sheet_rows(
    content: bytes, sheets: Collection[str] | None, check_other_sheets: bool
) -> Iterator[_DecodedRow]:
    if not content:
        raise ValueError("the file is empty")
    workbook = xlsx.Workbook(content)
    yield None, None, [], None
    for sheet in workbook.sheets:
        rows = workbook.rows(sheet)
        if sheets is None or sheet in sheets:
            yield sheet, *next(rows, (0, [])), None
            for row_idx, cells in rows:
                yield sheet, row_idx, cells, None
        elif check_other_sheets:
            deque(rows, maxlen=0)


def _read_rows_or_error(
    read_rows: Callable[[], Iterator[_DecodedRow]], max_buffered_cells: int
) -> Iterable[_DecodedRow]:
    """Return all rows from ``read_rows()``, or a single error row if it fails.

    A workbook too large to buffer is read twice: once to validate it and once to stream it.
    """
    buffered_rows, n_cells = [], 0
    try:
        for row in read_rows():
            n_cells += len(row[2])
            if n_cells <= max_buffered_cells:
                buffered_rows.append(row)
    except MemoryError:
        raise
    except Exception as error:
        return [(None, None, [], f"{type(error).__name__}: {error}")]
    return buffered_rows if n_cells <= max_buffered_cells else read_rows()


def _to_batch(batch: pa.RecordBatch, rows: list[_DecodedRow]) -> pa.RecordBatch:
    for (name, arrow_type), values in zip(_DECODED_ARROW_TYPES.items(), zip(*rows)):
        batch = batch.append_column(name, pa.array(values, arrow_type))
    return batch
