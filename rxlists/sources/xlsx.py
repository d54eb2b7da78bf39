"""Parse the bytes of an XLSX workbook (ECMA-376) into rows of ``(kind, text)`` cells.

This is the only step that Spark has no built-in reader for. It runs on the executors, depends only
on the standard library, and leaves all data cleaning to the DataFrame operators.
"""

import io
import math
import posixpath
import re
import string
import zipfile
from collections.abc import Iterator
from datetime import datetime, time, timedelta
from decimal import Decimal
from xml.etree.ElementTree import Element, TreeBuilder, XMLParser, fromstring

Cell = tuple[str, str]

# Fallback paths for parts that the workbook's relationships don't declare.
_DEFAULT_PART_PATHS = {
    "styles": "xl/styles.xml",
    "sharedStrings": "xl/sharedStrings.xml",
}

# Ids of the built-in date and time number formats.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERAL = re.compile(
    r'"[^"]*"|[\\_*].|\[(?!(?:h+|m+|s+)\])[^\]]*\]', re.IGNORECASE
)
_SECONDS_PER_DAY = 86_400

# Bytes of XML to parse at a time, which limits how much of a sheet is held in memory.
CHUNK_BYTES = 1 << 16


class Workbook:
    """An XLSX workbook reader. Malformed content raises on construction or while reading rows."""

    def __init__(self, content: bytes) -> None:
        self._package = zipfile.ZipFile(io.BytesIO(content))
        archive_paths = set(self._package.namelist())
        root_parts = (
            dict(self._relations("").values()) if "_rels/.rels" in archive_paths else {}
        )
        workbook_part = root_parts.get("officeDocument", "xl/workbook.xml")
        workbook_xml = fromstring(self._package.read(workbook_part))
        relationships = self._relations(workbook_part)
        candidate_parts = [*_DEFAULT_PART_PATHS.items(), *relationships.values()]
        parts = {
            rel_type: part
            for rel_type, part in candidate_parts
            if part in archive_paths
        }

        self.sheets: dict[str, str] = {}
        for sheet in workbook_xml.iterfind("{*}sheets/{*}sheet"):
            (rel_id,) = (value for key, value in sheet.items() if key.endswith("}id"))
            rel_type, part = relationships[rel_id]
            if rel_type == "worksheet":
                self.sheets.setdefault(sheet.attrib["name"], part)

        properties = workbook_xml.find("{*}workbookPr")
        self._from_1904 = properties is not None and properties.get("date1904") in (
            "1",
            "true",
        )
        self._date_styles = (
            self._find_date_styles(parts["styles"]) if "styles" in parts else set()
        )
        strings = (
            self._elements(parts["sharedStrings"], "si")
            if "sharedStrings" in parts
            else ()
        )
        self._strings = dict(enumerate(map(_join_text_runs, strings)))

    def rows(self, sheet: str) -> Iterator[tuple[int, list[Cell | None]]]:
        """Yield each non-empty row of the sheet as its 0-based index and its cells by column."""
        row_number = 0
        column_indices: dict[str, int] = {}
        for row in self._elements(self.sheets[sheet], "row"):
            namespace = row.tag.removesuffix("row")
            cells: dict[int, Cell] = {}
            col_idx, row_ref = -1, row.get("r")
            for element in row.findall(namespace + "c"):
                col_idx += 1
                if cell_ref := element.get("r"):
                    letters = cell_ref.rstrip(string.digits)
                    if letters not in column_indices:
                        column_indices[letters] = _parse_column_index(letters)
                    col_idx = column_indices[letters]
                    row_ref = row_ref or cell_ref[len(letters) :]
                cell = self._cell(element, namespace)
                if cell[1]:
                    cells[col_idx] = cell
            row_number = int(row_ref or row_number + 1)
            if not 0 < row_number < 2**31:
                raise ValueError(f"row {row_number} is outside the sheet")
            if cells:
                yield row_number - 1, list(map(cells.get, range(max(cells) + 1)))

    def _cell(self, element: Element, namespace: str) -> Cell:
        cell_type = element.get("t", "n")
        if cell_type == "inlineStr":
            return "text", "".join(
                map(_join_text_runs, element.findall(namespace + "is"))
            )
        value = element.findtext(namespace + "v")
        if not value:
            return "blank", ""
        if cell_type == "s":
            return "text", self._strings[int(value)]
        if cell_type == "n":
            is_date = int(element.get("s", 0)) in self._date_styles
            return (
                _parse_serial_date(float(value), self._from_1904)
                if is_date
                else _parse_number(value)
            )
        if cell_type == "b":
            return "bool", str(value.strip() in ("1", "true"))
        if cell_type == "d":
            return _parse_iso_date(value.strip())
        return ("error" if cell_type == "e" else "text"), value

    def _relations(self, part: str) -> dict[str, tuple[str, str]]:
        """Return the type and target path of each relationship of ``part``, keyed by its id."""
        folder, name = posixpath.split(part)
        relationships = {}
        for rel in fromstring(
            self._package.read(posixpath.join(folder, "_rels", f"{name}.rels"))
        ):
            target = posixpath.normpath(posixpath.join(folder, rel.attrib["Target"]))
            relationships[rel.attrib["Id"]] = posixpath.basename(
                rel.attrib["Type"]
            ), target.lstrip("/")
        return relationships

    def _find_date_styles(self, part: str) -> set[int]:
        styles = fromstring(self._package.read(part))
        is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
        for num_fmt in styles.iterfind("{*}numFmts/{*}numFmt"):
            code = _FORMAT_LITERAL.sub("", num_fmt.get("formatCode", "")).split(";")[0]
            is_date_format[int(num_fmt.attrib["numFmtId"])] = bool(
                set(code.lower()) & set("dmyhs")
            )
        formats = (
            int(xf.get("numFmtId", 0)) for xf in styles.iterfind("{*}cellXfs/{*}xf")
        )
        return {
            style
            for style, format_id in enumerate(formats)
            if is_date_format.get(format_id)
        }

    def _elements(self, part: str, name: str) -> Iterator[Element]:
        """Stream the root's children and grandchildren with tag ``name`` in its namespace."""
        builder = TreeBuilder()
        # Build the root inside a wrapper element so that it is accessible before parsing finishes.
        document = builder.start("document", {})
        parser, chunk = XMLParser(target=builder), None
        with self._package.open(part) as stream:
            while chunk != b"":
                if chunk := stream.read(CHUNK_BYTES):
                    parser.feed(chunk)
                else:
                    parser.close()
                for root in document:
                    parsed = _detach_parsed_elements(root, at_end=not chunk)
                    yield from (
                        item
                        for item in parsed
                        if item.tag == _get_namespace(root) + name
                    )


def _detach_parsed_elements(root: Element, at_end: bool) -> list[Element]:
    """Detach and return children and grandchildren, except trailing ones that may be incomplete."""
    n_closed = len(root) if at_end else len(root) - 1
    parsed = [item for child in root[:n_closed] for item in (*child, child)]
    del root[:n_closed]
    if len(root) and root[0].tag == _get_namespace(root) + "sheetData":
        parsed += root[0][:-1]
        del root[0][:-1]
    return parsed


def _get_namespace(element: Element) -> str:
    return element.tag[: element.tag.find("}") + 1]


def _join_text_runs(item: Element) -> str:
    """Return the content of a plain or rich text element, excluding phonetic hints."""
    if len(item) == 1 and item[0].tag.endswith("}t"):
        return item[0].text or ""
    namespace = _get_namespace(item)
    runs = [item, *item.findall(namespace + "r")]
    return "".join(run.findtext(namespace + "t", "") for run in runs)


def _parse_column_index(letters: str) -> int:
    if not re.fullmatch("[A-Za-z]{1,3}", letters):
        raise ValueError(f"{letters!r} is not a column")
    return (
        sum(
            (ord(letter) - 64) * 26**n
            for n, letter in enumerate(reversed(letters.upper()))
        )
        - 1
    )


def _parse_number(value: str) -> Cell:
    if value.lstrip("+-").isdigit():
        return "int", str(int(value))
    number = float(value)
    if not math.isfinite(number):
        return "error", "#NUM!"
    if number.is_integer():
        return "int", str(int(number))
    return "float", format(Decimal(repr(number)), "f")


def _parse_serial_date(serial: float, is_1904: bool) -> Cell:
    # The 1900 date system includes a nonexistent 29 February 1900, so earlier dates shift by a day.
    epoch = (
        datetime(1904, 1, 1)
        if is_1904
        else datetime(1899, 12, 31 if serial < 60 else 30)
    )
    try:
        timestamp = epoch + timedelta(
            seconds=math.floor(serial * _SECONDS_PER_DAY + 0.5)
        )
    except (OverflowError, ValueError):
        return "error", "#VALUE!"
    return (
        ("time", timestamp.time().isoformat())
        if serial < 1
        else ("datetime", str(timestamp))
    )


def _parse_iso_date(value: str) -> Cell:
    if value[2:3] == ":":
        return "time", time.fromisoformat(value).strftime("%H:%M:%S")
    timestamp = datetime.fromisoformat(value) + timedelta(milliseconds=500)
    return "datetime", str(timestamp.replace(microsecond=0, tzinfo=None))
