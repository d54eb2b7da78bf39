"""A minimal XLSX writer."""

import io
import zipfile
from datetime import datetime, time
from xml.sax.saxutils import escape, quoteattr

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
OFFICE_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

DATE_STYLES = '<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/></cellXfs>'


def build_sheet_xml(rows_xml: str) -> str:
    return f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'


def build_xlsx_package(
    sheets: dict[str, str],
    strings: str = "",
    styles: str = DATE_STYLES,
    settings: str = "",
) -> bytes:
    """Build a workbook from raw XML. Sheet files are numbered in reverse so readers can't guess paths."""

    def build_rels_xml(*relationships: tuple[str, str]) -> str:
        entries = "".join(
            f'<Relationship Id="r{idx}" Type="{OFFICE_RELS_NS}/{rel_type}" Target="{target}"/>'
            for idx, (rel_type, target) in enumerate(relationships)
        )
        return f'<Relationships xmlns="{PACKAGE_RELS_NS}">{entries}</Relationships>'

    sheet_paths = [
        f"worksheets/sheet{len(sheets) - idx}.xml" for idx in range(len(sheets))
    ]
    sheet_entries = "".join(
        f'<sheet name={quoteattr(name)} r:id="r{idx}"/>'
        for idx, name in enumerate(sheets)
    )
    parts = {
        "_rels/.rels": build_rels_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{OFFICE_RELS_NS}">'
            f"<workbookPr {settings}/><sheets>{sheet_entries}</sheets></workbook>"
        ),
        "xl/_rels/workbook.xml.rels": build_rels_xml(
            *[("worksheet", path) for path in sheet_paths],
            ("styles", "/xl/styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/styles.xml": f'<styleSheet xmlns="{SPREADSHEET_NS}">{styles}</styleSheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{strings}</sst>',
        **{f"xl/{path}": xml for path, xml in zip(sheet_paths, sheets.values())},
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(zipfile.ZipInfo(name), xml, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def grid_to_xml(grid: dict[int, list]) -> str:
    """Serialize ``{row_idx: [(kind, text) or None, ...]}`` to worksheet XML."""
    return build_sheet_xml(
        "".join(
            f'<row r="{row_idx + 1}">{"".join(map(_cell_to_xml, cells))}</row>'
            for row_idx, cells in sorted(grid.items())
        )
    )


def build_workbook(grids: dict[str, dict[int, list]]) -> bytes:
    return build_xlsx_package({name: grid_to_xml(grid) for name, grid in grids.items()})


def cells(*values: object) -> list:
    """Convert Python values to ``(kind, text)`` cells, preserving ``None``."""
    cell_types = {
        str: "text",
        bool: "bool",
        int: "int",
        float: "float",
        datetime: "datetime",
    }
    return [
        None if v is None else (cell_types.get(type(v), "time"), str(v)) for v in values
    ]


def _cell_to_xml(cell: tuple | None) -> str:
    cell_type, text = cell or (None, None)
    if cell_type in (None, "blank") or not text:
        return "<c/>"
    if cell_type == "text":
        return (
            f'<c t="inlineStr"><is><t>{escape(text, {chr(13): "&#13;"})}</t></is></c>'
        )
    if cell_type == "bool":
        return f'<c t="b"><v>{int(text == "True")}</v></c>'
    if cell_type == "error":
        return f'<c t="e"><v>{text}</v></c>'
    if cell_type in ("int", "float"):
        return f"<c><v>{text}</v></c>"
    epoch = datetime(1899, 12, 30)
    if cell_type == "time":
        text = str(datetime.combine(epoch, time.fromisoformat(text)))
    serial = (datetime.fromisoformat(text) - epoch).total_seconds() / 86400
    return f'<c s="1"><v>{serial!r}</v></c>'
