"""A small, complete set of input tables in which nearly every row covers an edge case.

All pages, names, barcodes and corrupt files here are synthetic test data.
"""

import json
from dataclasses import astuple
from datetime import datetime, timedelta
from random import Random

from rxlists.specs import ColumnSpec, DatasetSpec
from rxlists.standard_lists import RAW_NAMES, STANDARD_SPECS
from tests.support.tables import append_rows
from tests.support.workbooks import grid_to_xml, build_xlsx_package

START_TIME = datetime(2024, 3, 9)

# A custom spec, not one of the built-ins. It shares a sheet with another spec and has its own null tokens.
EXTRA_SPEC = DatasetSpec(
    "substance_codes",
    "etkin_madde_listesi.xlsx",
    "Sheet1",
    5,
    "kodlar.jsonl",
    (ColumnSpec("kodu", 'the "code".x', pinned=True), ColumnSpec("2024", "year")),
    null_tokens=("-",),
)
SPECS = [*STANDARD_SPECS, EXTRA_SPEC]

PADDING = ["", "", "", "", " ", "\xa0", "\n", "　\t"]
BLANK_CELLS = [
    None,
    ("blank", None),
    ("blank", "x"),
    (None, "x"),
    ("text", ""),
    ("int", None),
]
NULL_CELLS = [*BLANK_CELLS, ("error", "#DIV/0!"), ("text", "N/A"), ("text", "nan")]
EDGE_CASE_TEXTS = [
    " NA ",
    "na",
    " ",
    "-",
    'a "b" \\ c/d',
    "iki\nsatır\tç",
    "z​",
    "😀",
    "～",
    "5 ",
]
CELL_POOLS = [
    [
        ("text", text)
        for text in ["ASPİRİN", " parol\xa0", "1e3", "1.", ".5", "٣", *EDGE_CASE_TEXTS]
    ],
    [
        ("int", "7"),
        ("int", "-3"),
        ("int", "100"),
        ("text", "007"),
        ("text", "+5"),
        ("text", "-0"),
    ],
    [("int", "9007199254740993123456"), ("int", "0")],
    [
        ("float", "0.5"),
        ("float", "0.00000000004"),
        ("float", "-9.99999999996"),
        ("text", "2.50"),
    ],
    [("datetime", "2024-03-10 02:30:00"), ("datetime", "1955-01-01 00:00:01")],
    [("bool", "True"), ("bool", "False")],
    [("time", "08:15:00"), ("time", "23:59:59")],
]

VERSION_FILENAMES = [
    "a.xlsx",
    "a.xlsx",
    "A.xlsx",
    "b.xlsx",
    "b.xlsx?v=1&x=2",
    "ü ç.xlsx#s",
    " c.xlsx",
    "",
]
URL_PREFIXES = [
    "",
    "/d/",
    "../",
    "./x/../../../",
    "//cdn.example/f/./",
    "https://o.example/a/../b/",
]
URLS = [
    "https://s.example/p/q/r?x=/y#z",
    "https://s.example",
    "http://s.example/p/",
    "no/scheme",
]
ANCHOR_TEMPLATES = [
    '<a href="{}">x</a>',
    '<a href="{}">x</a>',
    "<A\nclass=hidden title='a > b' HREF = ' {} ' href=second.xlsx aria-hidden=true>",
    '<a data-href="no.xlsx" title="not hidden here"href="{}"/>',
    '<a style="color:red" style="display:none" href="{}">',
    '<a href="{}" HIDDEN>',
    '<a STYLE="color:red; Display :\tNone" href="{}">',
]
IGNORED_HTML_SNIPPETS = [
    "",
    '<!-- <a href="comment.xlsx"> -->',
    "<SCRIPT type=x>if (a<b) w('<a href=\"script.xlsx\">')</script >",
    '<style>/* <a href="style.xlsx"> */</style>',
    "<p title=\"<a href='attribute.xlsx'> <!--\">1 < 2",
    '<area href="area.xlsx"><abbr href="abbr.xlsx"><a href=UPPER.XLSX><a name=n><a><a href="">',
]

PRICES = [
    *[
        "12.5",
        "12,50",
        " 12,50 € ",
        "1.234",
        "1.234,565",
        "1234,5€",
        "0",
        "0,004",
        "7",
        "007.005",
    ],
    *[
        "9999999999999999.99",
        "9999999999999999.995",
        "1" * 50,
        "1,234.50",
        "12.34,5",
        "-5",
        "+5",
    ],
    *["5-6", "€", "5€€", "1.234.567", "12,", "yok", "", " ", None],
]
DATES = [
    *[
        "1579046400000",
        "-1",
        "-2208988800000",
        "-2208988800001",
        "4102444800000",
        "9" * 25,
        "0",
    ],
    *[
        "29.02.2020",
        "29.02.2021",
        "1.2.2020",
        "01.01.1899",
        "31.12.2099",
        "00.01.2020",
        "iptal",
    ],
]
DRUGS = [
    "PAROL 500 MG",
    "Parol 500mg",
    "PARÖL 50 MG",
    "PAROLL 500 MG",
    "PRL 500 MG",
    "XPAR 500 MG",
]
DRUGS += ["PAROL 2,5 mg 7 TABLET", "XPAR 2.5MG 028 tablet (1 ml)"]
COMPANIES = [
    *[
        "ŞİFA İLAÇ A.Ş.",
        "Sifa Ilac AS",
        "SİFAR İLAÇ A.Ş.",
        "SİFAR İLAÇ A.T.",
        "SFİA İLAÇ A.Ş.",
    ],
    *["ABCDEFG", "ABCDEFX", "ABCDEFGH", "ABCDEFGHH", "&"],
]
SUBSTANCES = [
    "kafein",
    "KAFEİN + parasetamol",
    "kafein/Kafein,,",
    "çinko sülfat, imatinib",
    "+",
]
EDGE_CASE_JSON_LINES = [
    *[
        "",
        " \xa0",
        "null",
        "[]",
        '[{"etkin_madde":"x"}]',
        '"x"',
        "3",
        "{}",
        " {} \r\n",
        "{},{}",
    ],
    *[
        '{"etkin_madde":"x"',
        '{"etkin_madde":"x"} y',
        "{}}",
        "{}]",
        "{}{}",
        "{'etkin_madde':'x'}",
    ],
    *[
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
        '{"a":"\t"}',
        '{"a":"\\q"}',
        '{"a":{"b":[{}]}}',
    ],
    "\xa0{}",
    '{"etkin_madde":"x","etkin_madde_adi":"x","etkin_madde":"y","etkin_madde_adi":null}',
    '{"ETKIN_MADDE":"x","hastalik_tani":":1:","kisitlama":"a\\/b } \\u00fc\\ud83d\\ude00"}',
    '{"kisitlama":{"a":1,"a":2},"hastalik_tani":"x","end":null,"malformed":"x"}',
    *[
        "{1:2}",
        '{"a":"\\1}',
        '{"a":1.}',
        '{"a":-}',
        '{"end":true}{"a":1}',
        '{"a":{"b":1}',
        "{,}",
    ],
]
FILE_COUNTS = [
    *[
        "3",
        "3.0",
        "3.5",
        "-2",
        "1e3",
        "1.5E1",
        "1e-2",
        "1e30",
        "9223372036854775807",
        "true",
    ],
    *[
        "9223372036854775808",
        "9007199254740993.0",
        '" 007 "',
        '"3.0"',
        '"-3"',
        '""',
        "null",
    ],
    *['"99999999999999999999"', "-0.0", "1e-30", "[3]", '"3:"'],
]


def write_edge_case_tables(data_dir: str, seed: int = 1) -> None:
    """Write every table as two files in random row order, heavily skewed to source 1 and site 1."""
    rng = Random(seed)
    sources = [
        (
            5 * site + ordinal + 1,
            site + 1,
            name,
            ordinal,
            "https://s.example",
            "/ç ",
            raw_name,
        )
        for site in range(8)
        for ordinal, (name, raw_name) in enumerate(RAW_NAMES.items())
    ]
    workbooks = _generate_workbooks(rng, sources)
    captures, downloads = _generate_captures_and_downloads(rng, sources, workbooks)
    source_ids = [source[0] for source in sources]
    unique_tables = {
        "dataset_specs": specs_to_rows(SPECS),
        "source_catalog": sources[:-3],
        "workbooks": workbooks,
        "version_ledger": [
            (source_id, rng.choice([None, "a.xlsx\n", *VERSION_FILENAMES]))
            for source_id in rng.sample(source_ids, 30)
        ],
        "raw_snapshots": [
            (
                source_id,
                rng.choice(VERSION_FILENAMES),
                _choose_file_id(rng, source_id, workbooks),
            )
            for source_id in rng.sample(source_ids, 34)
        ],
    }
    tables_with_duplicates = {
        "page_captures": captures,
        "downloads": downloads,
        "sheet_rows": _generate_sheet_rows(rng, sources),
        **_generate_export_tables(rng),
    }
    for name, rows in (unique_tables | tables_with_duplicates).items():
        rows = rows + (
            rng.choices(rows, k=len(rows) // 8)
            if name in tables_with_duplicates
            else []
        )
        rng.shuffle(rows)
        append_rows(data_dir, name, rows[::2])
        append_rows(data_dir, name, rows[1::2])


def specs_to_rows(specs: list[DatasetSpec]) -> list[tuple]:
    return [
        (
            s.dataset,
            ordinal,
            s.raw_name,
            s.sheet,
            s.header_row,
            s.output_name,
            s.null_tokens,
        )
        + ([astuple(column) for column in s.column_map],)
        for ordinal, s in enumerate(specs)
    ]


def _add_random_padding(rng: Random, text: str) -> str:
    return rng.choice(PADDING) + text + rng.choice(PADDING)


def _generate_grid(rng: Random, spec: DatasetSpec) -> dict[int, list]:
    def choose_header_variant(header: str) -> str:
        variants = [header] * 8 + [
            header.title(),
            header[1:],
            header.replace(" ", "\n"),
        ]
        return _add_random_padding(rng, rng.choice(variants))

    headers = [
        ("text", choose_header_variant(c.header))
        for c in spec.column_map
        if rng.random() < 0.9
    ]
    headers += rng.sample([("int", "2024"), ("text", " "), ("text", "SIRA"), None], 2)
    headers += rng.choices(headers, k=rng.choice([0, 0, 1]))
    headers += [("text", spec.column_map[0].header + "  ")] * (rng.random() < 0.1)
    rng.shuffle(headers)
    pools = [sum(rng.sample(CELL_POOLS, rng.choice([1, 1, 2])), []) for _ in headers]
    noise_rate = rng.choice([0, 0, 0.2, 0.7])

    header_idx = spec.header_row + rng.choice([0] * 10 + [1, -1])
    grid = {0: [("text", "LİSTE")], header_idx: headers}
    for row_idx in range(header_idx + 1, header_idx + 1 + rng.choice([0, 1, 3, 6, 14])):
        row = [
            rng.choice(NULL_CELLS if rng.random() < noise_rate else pool)
            for pool in pools
        ]
        noise_rows = [headers, grid[max(grid)], row[:1], [], [("text", " ")] * len(row)]
        if rng.random() >= noise_rate / 3:
            grid[row_idx] = rng.choice(noise_rows) if rng.random() < noise_rate else row
    if rng.random() < 0.3:
        grid[max(grid) + 2] = rng.choice([[None, ("text", "Dipnot")], BLANK_CELLS])
    return rng.choice([grid] * 18 + [{3: BLANK_CELLS}, {0: grid[0], 9: []}])


def _generate_sheets(rng: Random, raw_name: str) -> dict[str, dict[int, list]]:
    sheets = {"Notlar": {2: [("text", "barkod"), ("text", "BARKOD")]}}
    for spec in STANDARD_SPECS:
        if spec.raw_name == raw_name:
            sheets[spec.sheet + " " * (rng.random() < 0.1)] = _generate_grid(rng, spec)
    return sheets


def _generate_sheet_rows(rng: Random, sources: list[tuple]) -> list[tuple]:
    rows = []
    for source_id, *_, raw_name in sources[:10] + sources[-4:]:
        editions = []
        for day in range(40 if source_id == 1 else 8):
            is_reissue = editions and rng.random() < 0.25
            editions.append(
                rng.choice(editions[-2:])
                if is_reissue
                else _generate_sheets(rng, raw_name)
            )
            for sheet, grid in editions[-1].items():
                rows += [
                    (source_id, START_TIME + timedelta(day), sheet, *row)
                    for row in grid.items()
                ]
    return rows


def _generate_workbooks(rng: Random, sources: list[tuple]) -> list[tuple]:
    rows = []
    for file_id, (source_id, *_, raw_name) in enumerate(sources * 3 + sources[:1] * 20):
        sheets = {
            name: grid_to_xml(grid)
            for name, grid in _generate_sheets(rng, raw_name).items()
        }
        valid_file = build_xlsx_package(sheets)
        corrupt_files = [
            b"",
            b"<html>",
            valid_file[:200],
            build_xlsx_package(sheets | {"Notlar": "<worksheet><row>"}),
        ]
        content = rng.choice(
            [valid_file] * 16 + corrupt_files + [row[-1] for row in rows[-5:-4]]
        )
        rows.append(
            (
                file_id,
                source_id,
                raw_name,
                START_TIME + timedelta(rng.randrange(3)),
                content,
            )
        )
    return rows


def _choose_file_id(rng: Random, source_id: int, workbooks: list[tuple]) -> int:
    """Return the ID of one of the source's files, a file shared across sources, or a missing file."""
    return rng.choice(
        [row[0] for row in workbooks if row[1] == source_id] * 2 + [0, 0, 9999]
    )


def _generate_captures_and_downloads(
    rng: Random, sources: list[tuple], workbooks: list[tuple]
) -> tuple[list, list]:
    captures, downloads = [], []
    polled_source_ids = [1] * 120 + [
        source[0] for source in sources if source[0] != 7
    ] * 6
    for capture_id, source_id in enumerate(
        rng.sample(polled_source_ids, len(polled_source_ids))
    ):
        version = rng.choice(VERSION_FILENAMES)
        href = rng.choice(URL_PREFIXES) + (version or "x.xlsx/")
        href = (
            href.replace("&", "&amp;").replace("ü", "&#xFC;").replace("ç", "&ccedil;")
        )
        href = href.replace(".x", rng.choice([".x", ".x", "&#46;x"]))
        page = (
            rng.choice(IGNORED_HTML_SNIPPETS)
            + rng.choice(ANCHOR_TEMPLATES).format(href)
            + "<a href=old.xlsx.bak>"
        )
        html = rng.choice([page] * 12 + [None, "", rng.choice(IGNORED_HTML_SNIPPETS)])
        observed_at = START_TIME + timedelta(hours=12 * rng.randrange(40))
        received_at = observed_at + timedelta(days=rng.choice([0, 0, 0, 3]))
        # Space the IDs far apart so that stored tables span multiple partitions.
        capture_id *= 10_000
        run_id, url = rng.randrange(90), rng.choice(URLS)
        captures.append(
            (capture_id, run_id, source_id, observed_at, received_at, url, html)
        )
        for _ in range(rng.choice([0, 1, 1, 1, 2, 6])):
            downloads.append(
                (
                    len(downloads),
                    rng.choice([capture_id] * 12 + [None, 5]),
                    version + rng.choice([""] * 5 + [".tmp", " "]),
                    _choose_file_id(rng, source_id, workbooks),
                    observed_at
                    + timedelta(seconds=rng.choice([-1, 0, 30, 60, 60.001, 9000])),
                )
            )
    return captures, downloads


def _generate_export_tables(rng: Random) -> dict[str, list[tuple]]:
    barcodes = ["8690000000012", "8690000000029", "8690000000013", "012", "12", "9"]
    barcodes += [str(number) for number in range(100, 112)]

    def choose_dirty_value(*choices: str) -> str | None:
        if rng.random() < 0.1:
            return rng.choice([None, None, "", " ", "-", "N/A", " N/A", "BARKOD", "1​"])
        return _add_random_padding(rng, rng.choice(choices))

    def generate_licence_details() -> list:
        atc_codes = ["N02BE01", "n02be51", "A10BA02", "N02", "İ02BE01"]
        licence_numbers = [f"2020/{number}" for number in range(60)] + ["yok"] * 10
        return [
            choose_dirty_value(*pool)
            for pool in (
                DRUGS,
                SUBSTANCES,
                atc_codes,
                COMPANIES,
                licence_numbers,
                DATES,
            )
        ]

    def generate_editions(skipped_site: int) -> list[tuple]:
        return [
            (site, START_TIME + timedelta(10 * day), rng.choice([1, 8, 16, 16]))
            for site in sorted(set(range(1, 7)) - {skipped_site})
            for day in rng.sample(range(20), 14 if site == 1 else 3)
        ]

    def generate_json_line() -> str:
        field_values = [
            *SUBSTANCES[:2],
            "caffeine",
            " Çinko Sülfat\xa0",
            "imatinib",
            "-",
            " ",
        ]
        field_values += [None, 3, {}]
        keys = [
            "etkin_madde",
            "etkin_madde_adi",
            "hastalik_tani",
            "kisitlama",
            "farmasotik_form",
        ]
        record = json.dumps(
            {key: rng.choice(field_values) for key in rng.sample(keys, 4)}
        )
        return f'{record[:-1]}, "basvuru_dosyasi_sayisi": {rng.choice(FILE_COUNTS)}}}'

    licences, current_details = [], {}
    for site, edition_ts, row_count in generate_editions(2):
        for row_idx in range(row_count):
            barcode = rng.choice(barcodes)
            if (site, barcode) not in current_details or rng.random() < 0.2:
                current_details[site, barcode] = generate_licence_details()
            values = (
                [choose_dirty_value(barcode), *current_details[site, barcode]]
                if row_count > 1
                else [None] * 6 + ["N/A"]
            )
            licences.append((site, edition_ts, row_idx, *values))
    # Sites 7 and 8 duplicate site 1, except that site 8 omits the first row of each edition.
    licences += [
        (7 + offset, *r[1:])
        for offset in (0, 1)
        for r in licences
        if r[0] == 1 and r[2] >= offset
    ]
    lines = [
        (site, edition_ts, dataset, line_no, generate_json_line())
        for dataset, skipped_site in (
            ("active_substances", 5),
            ("foreign_substances", 6),
        )
        for site, edition_ts, row_count in generate_editions(skipped_site)
        for line_no in range(row_count)
    ]
    return {
        "licence_rows": licences,
        "price_rows": [
            (
                site,
                edition_ts,
                row_idx,
                choose_dirty_value(
                    *DRUGS, "PARL 500 MGG", "AROL 50 0 G", "P 500", "X 1"
                ),
            )
            + (choose_dirty_value(*COMPANIES), rng.choice(PRICES + PRICES[:10] * 3))
            for site, edition_ts, row_count in generate_editions(3)
            for row_idx in range(row_count)
        ],
        "prescription_rows": [
            (
                (
                    site,
                    edition_ts,
                    is_active,
                    row_idx,
                    choose_dirty_value(*DRUGS),
                    choose_dirty_value(*barcodes),
                    choose_dirty_value("N02BE01", "n02"),
                )
                + (
                    None,
                    choose_dirty_value(*COMPANIES),
                    choose_dirty_value("Normal", "Yeşil"),
                )
                if row_count > 1
                else (site, edition_ts, is_active, row_idx, *[None] * 6)
            )
            for site, edition_ts, row_count in generate_editions(4)
            for is_active in (True, False)
            for row_idx in range(row_count)
        ],
        "substance_lines": lines
        + [
            (1, START_TIME, "foreign_substances", 99 + n, text)
            for n, text in enumerate(EDGE_CASE_JSON_LINES)
        ],
    }
