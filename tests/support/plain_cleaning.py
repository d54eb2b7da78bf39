"""Pure-Python reference implementation of cleaning that processes one workbook at a time in memory."""

import re
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

from rxlists.specs import DatasetSpec, parse_specs
from tests.support.plain_xlsx import read_sheets
from tests.support.tables import load_rows


def clean_workbook(
    content: bytes, spec: DatasetSpec
) -> tuple[str, dict[int, dict] | None]:
    """Return the cleaning status and, if it is "written", the records keyed by row index."""
    try:
        sheets = read_sheets(content)
    except Exception:
        return "error", None
    if spec.sheet not in sheets:
        return "sheet_missing", None
    grid = sheets[spec.sheet]
    if grid and max(grid) < spec.header_row:
        return "error", None

    raw_headers = [cell and cell[1] for cell in grid.get(spec.header_row, [])]
    columns = {}
    for column in spec.column_map:
        matches = {
            raw
            for raw in raw_headers
            if raw and raw.strip().upper() == column.header.upper()
        }
        if len(matches) > 1:
            return "error", None
        if matches:
            col_idx = raw_headers.index(matches.pop())
            cells_by_row = {
                row_idx: row[col_idx]
                for row_idx, row in grid.items()
                if row_idx > spec.header_row and col_idx < len(row) and row[col_idx]
                if row[col_idx][0] != "error"
                and row[col_idx][1] not in spec.null_tokens
            }
            columns[column.name] = dict(
                zip(
                    cells_by_row,
                    _convert_cells(list(cells_by_row.values()), column.pinned),
                )
            )
    if not columns:
        return "no_columns", None
    non_empty_rows = sorted(set().union(*columns.values()))
    return "written", {
        row: {name: columns[name].get(row) for name in columns}
        for row in non_empty_rows
    }


def _convert_cells(
    cells: list[tuple[str, str]], keep_as_text: bool
) -> list[str | None]:
    cell_types = {cell_type for cell_type, _ in cells}
    texts = [text for _, text in cells]
    if keep_as_text or cell_types == {"time"}:
        return [text.strip() for text in texts]
    if all(re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text) for text in texts):
        decimal_ctx = Context(prec=400, rounding=ROUND_HALF_UP)
        rounded = [
            decimal_ctx.quantize(Decimal(text), Decimal("1e-10")) for text in texts
        ]
        return [
            format(decimal_ctx.normalize(decimal_ctx.plus(number)), "f")
            for number in rounded
        ]
    if cell_types == {"datetime"}:
        datetimes = [datetime.fromisoformat(text).replace(tzinfo=UTC) for text in texts]
        return [str(int(dt.timestamp()) * 1000) for dt in datetimes]
    if cell_types == {"bool"}:
        return [text.lower() for text in texts]
    return [text.strip() if cell_type == "text" else None for cell_type, text in cells]


class CleaningReference:
    """Computes the expected results of the workbook cleaning jobs."""

    def __init__(self, data_dir: str) -> None:
        self.specs = parse_specs(map(vars, load_rows(data_dir, "dataset_specs")))
        self.files = {row.file_id: row for row in load_rows(data_dir, "workbooks")}
        self.catalog = load_rows(data_dir, "source_catalog")

    def every_workbook(self):
        """Yield ``(file, spec, status, records)`` for each workbook and matching spec."""
        for file in self.files.values():
            for spec in self.specs:
                if spec.raw_name == file.raw_name:
                    yield file, spec, *clean_workbook(file.content, spec)

    def every_source(self, file_id_by_source: dict[int, int]):
        """Yield ``(source_id, spec, status, records)`` for each source and matching spec."""
        for source in self.catalog:
            file = self.files.get(file_id_by_source.get(source.source_id))
            for spec in self.specs:
                if spec.raw_name == source.raw_name:
                    result = (
                        clean_workbook(file.content, spec)
                        if file
                        else ("skipped", None)
                    )
                    yield source.source_id, spec, *result
