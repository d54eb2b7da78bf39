"""Helpers for reading and writing small Parquet test tables and comparing results."""

import os
import time
from collections import Counter
from collections.abc import Iterable
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rxlists.sources.tables import SCHEMAS


def append_rows(data_dir: str | Path, table_name: str, rows: Iterable[tuple]) -> None:
    """Append a part file with a later mtime than the existing ones. Values must be in schema order."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    path = table_dir / f"part-{part_number}.parquet"
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)
    os.utime(path, (time.time() + part_number,) * 2)


def load_rows(data_dir: str | Path, table_name: str) -> list[SimpleNamespace]:
    """Load a table's rows as objects with one attribute per column."""
    table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    return [SimpleNamespace(**row) for row in table.to_pylist()]


def as_tuples(rows: Iterable[SimpleNamespace]) -> list[tuple]:
    return [tuple(vars(row).values()) for row in rows]


def copy_tables(source_dir: str, target_dir: str | Path, *table_names: str) -> None:
    for name in table_names:
        append_rows(target_dir, name, as_tuples(load_rows(source_dir, name)))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.register(name, pq.read_table(path))
        return connection.sql(sql).to_arrow_table()


def assert_rows_equal(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, including duplicate counts but ignoring order."""
    actual_counts = Counter(map(_normalize_row, actual.collect()))
    expected_counts = Counter(map(_normalize_row, expected))
    unexpected = list((actual_counts - expected_counts).items())
    missing = list((expected_counts - actual_counts).items())
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected, such as {sorted(unexpected, key=repr)[:4]}; "
        f"{len(missing)} missing, such as {sorted(missing, key=repr)[:4]}"
    )


def _normalize_row(row: tuple) -> tuple:
    return tuple(
        float(f"{value:.12g}") if isinstance(value, float) else value for value in row
    )
