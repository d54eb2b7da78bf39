"""Test XLSX decoding with hand-written XML and synthetic corrupt files."""

import io
import zipfile
from datetime import datetime, time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rxlists.plans.datasets import scan_folder, xlsx_sheet_scan
from rxlists.sources import xlsx
from rxlists.sources.workbooks import decode_workbooks
from rxlists.sources.xlsx import Workbook
from tests.support.tables import append_rows, assert_rows_equal
from tests.support.workbooks import (
    SPREADSHEET_NS,
    cells,
    grid_to_xml,
    build_xlsx_package,
    build_sheet_xml,
    build_workbook,
)

RICH_TEXT = '<r><rPr><b/></rPr><t>ki</t></r><r><t xml:space="preserve">mya </t></r><rPh><t>x</t></rPh>'
UNREADABLE_ROW = ("", -1, -1, "unreadable", None)


@pytest.fixture(params=["parsed whole", "streamed"])
def either_way(request, monkeypatch):
    if request.param == "streamed":
        monkeypatch.setattr(xlsx, "CHUNK_BYTES", 7)


def decode(rows: str, **parts: str) -> dict[int, list]:
    return dict(
        Workbook(build_xlsx_package({"S": build_sheet_xml(rows)}, **parts)).rows("S")
    )


def decode_cell(cell_xml: str, **parts: str) -> tuple | None:
    return decode(f"<row>{cell_xml}</row>", **parts).get(0, [None])[0]


@pytest.mark.parametrize(
    ("xml", "expected"),
    [
        ('<c t="s"><v>0</v></c>', ("text", " a&b\n")),
        ('<c t="s"><v>1</v></c>', ("text", "kimya ")),
        ('<c t="s"><v>2</v></c>', None),
        (f'<c t="inlineStr"><is>{RICH_TEXT}</is></c>', ("text", "kimya ")),
        ('<c t="inlineStr"><is><t/></is></c>', None),
        ('<c t="str"><f>A1</f><v>007</v></c>', ("text", "007")),
        ("<c><f>1+2</f><v>3</v></c>", ("int", "3")),
        ("<c><f>1+2</f></c>", None),
        ('<c t="e"><v>#DIV/0!</v></c>', ("error", "#DIV/0!")),
        ('<c t="b"><v>0</v></c>', ("bool", "False")),
        ('<c t="b" s="1"><v>1</v></c>', ("bool", "True")),
        ("<c><v>8.699500000001E12</v></c>", ("int", "8699500000001")),
        ("<c><v>12345678901234567891</v></c>", ("int", "12345678901234567891")),
        ("<c><v>-0.0</v></c>", ("int", "0")),
        ("<c><v>12.300000000000001</v></c>", ("float", "12.3")),
        ("<c><v>1.5E-7</v></c>", ("float", "0.00000015")),
        ('<c s="1"><v>43845</v></c>', ("datetime", "2020-01-15 00:00:00")),
        ('<c s="1"><v>43845.999999</v></c>', ("datetime", "2020-01-16 00:00:00")),
        ('<c s="1"><v>1</v></c>', ("datetime", "1900-01-01 00:00:00")),
        ('<c s="1"><v>61</v></c>', ("datetime", "1900-03-01 00:00:00")),
        ('<c s="1"><v>0.52083333</v></c>', ("time", "12:30:00")),
        ('<c s="1"><v>8699500000001</v></c>', ("error", "#VALUE!")),
        (
            '<c t="d"><v>2020-01-15T10:00:00.6Z</v></c>',
            ("datetime", "2020-01-15 10:00:01"),
        ),
        ('<c s="1"/>', None),
    ],
)
def test_decodes_cell_types(either_way, xml, expected):
    shared_strings = f"<si><t> a&amp;b\n</t></si><si>{RICH_TEXT}</si><si><t/></si>"
    assert decode_cell(xml, strings=shared_strings) == expected


def test_1904_date_system():
    cell = decode_cell('<c s="1"><v>42383</v></c>', settings='date1904="true"')
    assert cell == ("datetime", "2020-01-15 00:00:00")


@pytest.mark.parametrize(
    ("code", "kind"),
    [
        (r"dd\.mm\.yyyy", "datetime"),
        ("[$-41F]MMMM;@", "datetime"),
        ("[h]", "datetime"),
        ("0&quot; adet&quot;;[Red]0", "int"),
        (r"[Magenta]0\ \m\g_s", "int"),
        ("General", "int"),
        ("0.00E+00", "int"),
    ],
)
def test_custom_number_formats(code, kind):
    styles = (
        f'<numFmts><numFmt numFmtId="164" formatCode="{code}"/></numFmts>'
        '<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs><cellXfs><xf numFmtId="164"/></cellXfs>'
    )
    assert decode_cell("<c><v>40000</v></c>", styles=styles)[0] == kind


def test_positions_with_omitted_rows_cells_and_addresses(either_way):
    rows = decode(
        '<row r="2" hidden="1"><c r="C2"><v>1</v></c><c/><c><v>2</v></c></row>'
        '<row><c><v>3</v></c></row><row><c r="AA7"><v>4</v></c></row>'
    )
    assert rows == {
        1: cells(None, None, 1, None, 2),
        2: cells(3),
        6: cells(*[None] * 26, 4),
    }


def test_namespace_prefixes(either_way):
    xml = f'<x:worksheet xmlns:x="{SPREADSHEET_NS}"><x:row><x:c><x:v>1</x:v></x:c></x:row></x:worksheet>'
    assert dict(Workbook(build_xlsx_package({"S": xml})).rows("S")) == {0: cells(1)}


def test_rows_in_other_namespaces_do_not_advance_row_index(either_way):
    rows = '<o:row xmlns:o="urn:other"/><row><c><v>1</v></c></row><row><c><v>2</v></c></row>'
    assert decode(rows) == {0: cells(1), 1: cells(2)}


def test_missing_relationships_fall_back_to_default_part_paths():
    package = build_xlsx_package(
        {"S": build_sheet_xml('<row><c t="s"><v>0</v></c></row>')}, "<si><t>x</t></si>"
    )
    stripped_package = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(package)) as source, zipfile.ZipFile(
        stripped_package, "w"
    ) as target:
        for name in set(source.namelist()) - {"_rels/.rels", "xl/styles.xml"}:
            target.writestr(
                name, source.read(name).replace(b'/sharedStrings"', b'/unknown"')
            )

    assert dict(Workbook(stripped_package.getvalue()).rows("S")) == {0: cells("x")}


def whole_seconds(moment: datetime | time) -> datetime | time:
    return moment.replace(microsecond=0)


CELL_VALUE_STRATEGY = st.one_of(
    st.text(st.characters(exclude_categories=["Cc", "Cs", "Cn"]), min_size=1),
    st.integers(),
    st.booleans(),
    st.datetimes(datetime(1900, 3, 1), datetime(9999, 1, 1)).map(whole_seconds),
    st.times().map(whole_seconds),
)


@given(
    st.dictionaries(
        st.integers(0, 1_048_575), st.lists(CELL_VALUE_STRATEGY, min_size=1)
    )
)
def test_round_trip(values):
    grid = {row_idx: cells(*row) for row_idx, row in values.items()}
    assert dict(Workbook(build_workbook({"S": grid})).rows("S")) == grid


def test_scan_marks_corrupt_workbooks_as_unreadable(spark, tmp_path):
    valid_sheets = {
        "A": grid_to_xml({1: cells("x", None, 2.5)}),
        "B": grid_to_xml({0: cells(time(8))}),
    }
    contents = [
        build_xlsx_package(valid_sheets),
        build_workbook({"Empty": {}}),
        b"",
        b"<html>",
        build_xlsx_package(valid_sheets)[:-30],
        build_xlsx_package(valid_sheets | {"C": valid_sheets["A"][:-20]}),
        build_xlsx_package(
            {"A": build_sheet_xml('<row><c t="s"><v>-1</v></c></row>')},
            "<si><t>x</t></si>",
        ),
    ]
    rows = [
        (n, 1, "x.xlsx", datetime(2024, 1, 1), content)
        for n, content in enumerate(contents)
    ]
    append_rows(tmp_path, "workbooks", rows)

    sheet_b_cell = ("B", 0, 0, "time", "08:00:00")
    assert_rows_equal(
        xlsx_sheet_scan(spark, str(tmp_path)),
        [
            (0, "A", 1, 0, "text", "x"),
            (0, "A", 1, 2, "float", "2.5"),
            (0, *sheet_b_cell),
        ]
        + [(file_id, *UNREADABLE_ROW) for file_id in range(2, 7)],
    )
    assert_rows_equal(
        xlsx_sheet_scan(spark, str(tmp_path), sheets=["B"]),
        [(0, *sheet_b_cell), (5, *sheet_b_cell)]
        + [(file_id, *UNREADABLE_ROW) for file_id in range(2, 5)],
    )


def test_multi_batch_workbooks_are_decoded_atomically(spark):
    xml = grid_to_xml({row_idx: cells(row_idx, "x") for row_idx in range(2000)})
    contents = [
        (1, build_xlsx_package({"S": xml})),
        (2, build_xlsx_package({"S": xml[:-40]})),
    ]
    workbooks_df = spark.createDataFrame(contents, "file_id bigint, content binary")

    decoded_df = decode_workbooks(workbooks_df, cells_per_batch=100)

    assert_rows_equal(
        decoded_df.selectExpr("file_id", "row_idx", "error IS NULL"),
        [(1, None, True), (2, None, False)]
        + [(1, row_idx, True) for row_idx in range(2000)],
    )


def test_scan_folder_includes_empty_files_and_special_file_names(spark, tmp_path):
    paths = ["alt/ürün %20+.xlsx", "_b.xlsx", "C.XLSX", "_site/.old/[a].xlsx"]
    for path in paths:
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(build_workbook({"S": {0: cells(1)}}))
    (tmp_path / "boş %20+.xlsx").touch()
    (tmp_path / "notes.txt").write_text("not a workbook")

    assert_rows_equal(
        scan_folder(spark, str(tmp_path)),
        [(path, "S", 0, 0, "int", "1") for path in paths]
        + [("boş %20+.xlsx", *UNREADABLE_ROW)],
    )
