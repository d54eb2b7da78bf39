"""A slow, DOM-based reference XLSX reader, kept independent so shared code can't mask decoding bugs."""

import io
import re
import zipfile
from datetime import datetime, timedelta
from decimal import Decimal
from xml.dom.minidom import Element, parseString

# IDs of the built-in date and time number formats.
_DATE_FORMAT_IDS = {str(number) for number in (*range(14, 23), 45, 46, 47)}


def read_sheets(content: bytes) -> dict[str, dict[int, list]]:
    """Parse each sheet into ``{row_idx: [(kind, text) or None, ...]}``. Raises on corrupt input."""
    archive = zipfile.ZipFile(io.BytesIO(content))

    def parse_part(name: str) -> Element:
        is_optional = name in ("xl/sharedStrings.xml", "xl/styles.xml")
        is_absent = is_optional and name not in archive.namelist()
        return parseString("<absent/>" if is_absent else archive.read(name))

    workbook = parse_part("xl/workbook.xml")
    styles = parse_part("xl/styles.xml")
    shared_strings = [
        _get_string_item_text(item)
        for item in _find_all(parse_part("xl/sharedStrings.xml"), "si")
    ]
    format_codes = _build_attribute_map(
        _find_all(styles, "numFmt"), "numFmtId", "formatCode"
    )
    format_ids = [
        xf.getAttribute("numFmtId")
        for xfs in _find_all(styles, "cellXfs")
        for xf in _find_all(xfs, "xf")
    ]
    is_date_style = [
        (
            _is_date_format(format_codes[key])
            if key in format_codes
            else key in _DATE_FORMAT_IDS
        )
        for key in format_ids
    ]
    uses_1904_epoch = {"1", "true"} & {
        item.getAttribute("date1904") for item in _find_all(workbook, "workbookPr")
    }
    epoch = datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)

    def read_cell(cell: Element) -> tuple[str, str]:
        cell_type = cell.getAttribute("t")
        value = "".join(map(_get_element_text, _find_all(cell, "v")))
        if cell_type == "inlineStr" or not value:
            return "text", _get_string_item_text(cell)
        if cell_type == "s":
            return "text", shared_strings[int(value)]
        if cell_type in ("str", "e"):
            return "text" if cell_type == "str" else "error", value
        if cell_type == "b":
            return "bool", str(value == "1")
        if cell.getAttribute("s") and is_date_style[int(cell.getAttribute("s"))]:
            dt = epoch + timedelta(seconds=round(float(value) * 86400))
            return (
                ("time", f"{dt:%H:%M:%S}")
                if float(value) < 1
                else ("datetime", str(dt))
            )
        if float(value).is_integer():
            return "int", str(int(Decimal(value)))
        return "float", f"{Decimal(str(float(value))):f}"

    relationships = _build_attribute_map(
        _find_all(parse_part("xl/_rels/workbook.xml.rels"), "Relationship"),
        "Id",
        "Target",
    )
    sheets = {}
    for sheet in _find_all(workbook, "sheet"):
        target = next(
            relationships[value]
            for key, value in sheet.attributes.items()
            if ":id" in key
        )
        grid = sheets.setdefault(sheet.getAttribute("name"), {})
        row_number = 0
        for row in _find_all(
            parse_part(target[1:] if target[0] == "/" else f"xl/{target}"), "row"
        ):
            row_number = int(row.getAttribute("r") or row_number + 1)
            column_number = 0
            for cell in _find_all(row, "c"):
                column_number = (
                    _parse_column_number(cell.getAttribute("r")) or column_number + 1
                )
                if (parsed_cell := read_cell(cell))[1]:
                    cells = grid.setdefault(row_number - 1, [])
                    cells += [None] * (column_number - 1 - len(cells)) + [parsed_cell]
    return sheets


def _find_all(parent: Element, tag: str) -> list[Element]:
    return parent.getElementsByTagNameNS("*", tag)


def _build_attribute_map(
    elements: list[Element], key_attr: str, value_attr: str
) -> dict[str, str]:
    return {
        element.getAttribute(key_attr): element.getAttribute(value_attr)
        for element in elements
    }


def _get_element_text(element: Element) -> str:
    return "".join(child.data for child in element.childNodes)


def _get_string_item_text(item: Element) -> str:
    return "".join(
        _get_element_text(run)
        for run in _find_all(item, "t")
        if run.parentNode.localName != "rPh"
    )


def _is_date_format(format_code: str) -> bool:
    return bool(
        re.search("[dmyhs]", re.sub(r'".*?"|\[.*?\]|\\.', "", format_code.lower()))
    )


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in filter(str.isalpha, cell_ref):
        number = 26 * number + int(letter, 36) - 9
    return number
