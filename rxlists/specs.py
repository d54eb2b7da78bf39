"""Dataset specs that map workbook sheets to cleaned output datasets."""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

# Strings that spreadsheet tools use to represent missing values.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Limit the number of specs because they are broadcast to every executor.
MAX_SPECS = 1000

_REQUIRED_FIELDS = (
    "dataset",
    "raw_name",
    "sheet",
    "header_row",
    "output_name",
    "column_map",
)


class SpecError(ValueError):
    """Raised when a spec is incomplete, invalid or conflicts with another spec."""


@dataclass(frozen=True)
class ColumnSpec:
    """A mapping from sheet header to output column. ``pinned`` columns are always read as text."""

    header: str
    name: str
    pinned: bool = False


@dataclass(frozen=True)
class DatasetSpec:
    """The cleaning configuration for one sheet. ``header_row`` is 0-based and counts blank rows."""

    dataset: str
    raw_name: str
    sheet: str
    header_row: int
    output_name: str
    column_map: tuple[ColumnSpec, ...]
    null_tokens: tuple[str, ...] = NULL_TOKENS

    def __post_init__(self) -> None:
        validation_error = self._problem()
        if validation_error:
            raise SpecError(f"spec {self.dataset!r}: {validation_error}")

    def _problem(self) -> str | None:
        missing = [
            name for name in _REQUIRED_FIELDS if getattr(self, name) in (None, "", ())
        ]
        if missing:
            return f"lacks {', '.join(missing)}"
        if not isinstance(self.header_row, int) or self.header_row < 0:
            return "header_row must be a whole number from 0 up"
        if self.output_name.startswith((".", "_")) or set(self.output_name) & set(
            "/\\:*?[]{}"
        ):
            return "output_name must be a plain file name"
        if not all(column.header and column.name for column in self.column_map):
            return "every mapped column needs a header and a name"
        if _has_duplicates(self.headers) or _has_duplicates(self.names):
            return "column_map repeats a header or a name"
        return None

    @property
    def names(self) -> list[str]:
        """The output column names, in order."""
        return [column.name for column in self.column_map]

    @property
    def headers(self) -> list[str]:
        """The mapped headers, upper-cased for comparison with sheet headers."""
        return [column.header.upper() for column in self.column_map]

    @classmethod
    def from_dict(cls, fields: Mapping[str, Any]) -> "DatasetSpec":
        """Build a spec from a JSON object or a table row."""
        values = {name: fields.get(name) for name in _REQUIRED_FIELDS}
        values["column_map"] = tuple(
            ColumnSpec(
                entry.get("header"), entry.get("name"), bool(entry.get("pinned"))
            )
            for entry in fields.get("column_map") or ()
        )
        tokens = fields.get("null_tokens")
        return cls(
            **values, null_tokens=NULL_TOKENS if tokens is None else tuple(tokens)
        )


def parse_specs(entries: Iterable[Mapping[str, Any]]) -> list[DatasetSpec]:
    """Parse and validate specs so that an invalid one fails the run before anything is written."""
    specs = [DatasetSpec.from_dict(entry) for entry in entries]
    if not 0 < len(specs) <= MAX_SPECS:
        raise SpecError(f"expected between 1 and {MAX_SPECS} specs")
    if _has_duplicates([spec.dataset for spec in specs]) or _has_duplicates(
        [spec.output_name for spec in specs]
    ):
        raise SpecError("two specs share a dataset or an output_name")
    return specs


def specs_from_table(config_df: DataFrame) -> list[DatasetSpec]:
    """Read specs from a configuration table, ordered by its ``ordinal`` column."""
    rows = config_df.orderBy("ordinal").limit(MAX_SPECS + 1).collect()
    return parse_specs(row.asDict(recursive=True) for row in rows)


def specs_from_json(path: str) -> list[DatasetSpec]:
    """Read specs from a local file containing a JSON array."""
    return parse_specs(json.loads(Path(path).read_text(encoding="utf-8")))


def find_spec(specs: Sequence[DatasetSpec], dataset: str) -> DatasetSpec:
    """Return the spec for ``dataset``, or raise ``SpecError`` if there is none."""
    for spec in specs:
        if spec.dataset == dataset:
            return spec
    raise SpecError(f"no spec for dataset {dataset!r}")


def spec_table(spark: SparkSession, specs: Sequence[DatasetSpec]) -> DataFrame:
    """Return the specs as a broadcast DataFrame, with the mapped headers upper-cased."""
    rows = [
        {
            "dataset": spec.dataset,
            "raw_name": spec.raw_name,
            "sheet": spec.sheet,
            "header_row": spec.header_row,
            "output_name": spec.output_name,
            "column_map": [
                {"header": header, "name": column.name, "pinned": column.pinned}
                for header, column in zip(spec.headers, spec.column_map)
            ],
        }
        for spec in specs
    ]
    return broadcast(spark.createDataFrame(pa.Table.from_pylist(rows)))


def _has_duplicates(values: Sequence[str]) -> bool:
    return len(set(values)) < len(values)
