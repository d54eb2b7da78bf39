"""Test the substance list jobs against Python's JSON parser and hand-written name examples."""

import json
import re
from collections import defaultdict
from datetime import datetime
from decimal import Decimal
from random import Random

from rxlists.operators.lists.substances import parse_lines
from rxlists.plans.exports import jsonl_load
from rxlists.plans.market import foreign_substance_coverage, substance_name_alignment
from tests.support.tables import append_rows, as_tuples, assert_rows_equal, load_rows

BASE_DATE = datetime(2024, 1, 1)


def normalize_text(text: str | None) -> str:
    transliterated = (text or "").translate(
        str.maketrans("çğıöşüÇĞİÖŞÜ", "CGIOSUCGIOSU")
    )
    return re.sub("[^A-Za-z0-9]", "", transliterated).upper()


def parse_line(dataset: str, line: str) -> tuple:
    try:
        record = json.loads(
            line, parse_float=Decimal, parse_int=Decimal, parse_constant=int
        )
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return "corrupt" if line.strip() else "blank", *[None] * 5

    def get_text(key: str) -> str | None:
        return record[key].strip() or None if isinstance(record.get(key), str) else None

    count = record.get("basvuru_dosyasi_sayisi")
    if isinstance(count, str) and re.fullmatch("[0-9]+", count.strip()):
        count = Decimal(count)
    is_int64 = (
        isinstance(count, Decimal) and count == int(count) and -(2**63) <= count < 2**63
    )
    name = get_text(
        "etkin_madde_adi" if dataset == "active_substances" else "etkin_madde"
    )
    other_fields = map(get_text, ["hastalik_tani", "kisitlama", "farmasotik_form"])
    return "ok", name, int(count) if is_int64 else None, *other_fields


def test_lines_are_loaded_or_quarantined(spark, data_dir, tmp_path):
    lines = set(as_tuples(load_rows(data_dir, "substance_lines")))
    parsed = {row: parse_line(row[2], row[4]) for row in lines}

    result_df = jsonl_load(spark, data_dir, str(tmp_path))

    assert_rows_equal(
        result_df, [(*row[:4], *values) for row, values in parsed.items()]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/substances"),
        [
            (*row[:4], *values[1:])
            for row, values in parsed.items()
            if values[0] == "ok"
        ],
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/quarantine/substance_lines"),
        [row for row, values in parsed.items() if values[0] == "corrupt"],
    )


def test_parse_lines_matches_python_parser_on_fuzzed_input(spark):
    # Fuzz a valid line with random insertions and deletions.
    valid_line = r'{"etkin_madde":"a\"b","basvuru_dosyasi_sayisi":-10.0e1,"kisitlama":[1,{"x":"}"}]}'
    rng, lines = Random(1), set()
    for _ in range(5000):
        offset = rng.randrange(len(valid_line) + 1)
        inserted = "".join(rng.choices('{}[]",:\\ 05.-e', k=rng.randrange(3)))
        lines.add(
            valid_line[:offset] + inserted + valid_line[offset + rng.randrange(3) :]
        )
    rows = [("foreign_substances", line) for line in lines]

    parsed_df = parse_lines(spark.createDataFrame(rows, "dataset string, line string"))

    assert_rows_equal(parsed_df, [(*row, *parse_line(*row)) for row in rows])


def test_foreign_substance_coverage(spark, data_dir):
    def filter_latest_edition(rows: list) -> list:
        latest_by_site = dict(sorted((row.site_id, row.published_at) for row in rows))
        return [row for row in rows if row.published_at == latest_by_site[row.site_id]]

    def get_substance_keys(dataset: str) -> set:
        lines = [
            row
            for row in load_rows(data_dir, "substance_lines")
            if row.dataset == dataset
        ]
        return {
            (row.site_id, normalize_text(parse_line(dataset, row.line)[1]))
            for row in filter_latest_edition(lines)
        }

    barcodes = defaultdict(set)
    for row in filter_latest_edition(load_rows(data_dir, "licence_rows")):
        if re.fullmatch("[0-9]+", (row.barkod or "").strip()):
            for substance in re.split("[+,/]", row.etkin_madde or ""):
                barcodes[row.site_id, normalize_text(substance)].add(row.barkod.strip())
    active_keys = get_substance_keys("active_substances")
    foreign_keys = get_substance_keys("foreign_substances")

    assert_rows_equal(
        foreign_substance_coverage(spark, data_dir),
        [
            (*key, len(barcodes[key]), key in active_keys)
            for key in foreign_keys
            if key[1]
        ],
    )


def test_name_alignment_across_languages_and_salt_forms(spark, tmp_path):
    expected = {
        "PARASETAMOL": ("parasetamol", "exact"),
        "Ceftriaxone Sodium": ("SEFTRİAKSON SODYUM", "spelling"),
        "ceftriaxone": ("seftriakson", "spelling"),
        "imatinib": ("imatinib mesilat", "salt_form"),
        "caffeine (anhydrous)": ("kafein", "salt_form"),
        "prednisolone": ("prednizolon", "spelling"),
        "sodium chloride": ("sodyum klorür", "spelling"),
        "potassium chloride": (None, "unmatched"),
        "codeine": ("kodein", "spelling"),
        "azythromicina": ("azitromisin", "similar"),
        "clarithromicyn b": (None, "unmatched"),
        "paracétamol": ("parasetamol", "spelling"),
        "céfazoline": ("sefazolin", "spelling"),
        "calcium carbonate": ("kalsiyum karbonat", "spelling"),
        "magnesium carbonate": (None, "unmatched"),
        "sodium selenite": ("sodyum selenit", "spelling"),
        "potassium selenite": (None, "unmatched"),
        "vitamine B 1": ("vitamin B1", "spelling"),
        "Vitamin B6": (None, "unmatched"),
        "vitamin K": (None, "unmatched"),
        "interferon alpha-2a": ("interferon alfa 2a", "spelling"),
        "interferon alfa 2b": (None, "unmatched"),
        "interferon beta 2a": (None, "unmatched"),
    }
    local_names = [
        "parasetamol",
        "SEFTRİAKSON SODYUM",
        "seftriakson",
        "prednizolon",
        "sodyum klorür",
    ]
    local_names += [
        "sefazolin",
        "kalsiyum karbonat",
        "sodyum selenit",
        "vitamin B1",
        "vitamin C",
    ]
    local_names += ["interferon alfa 2a"]
    foreign_names = [*expected, "caffeine / codeine", "-", None]
    lines = [("foreign_substances", {"etkin_madde": name}) for name in foreign_names]
    lines += [
        ("active_substances", {"etkin_madde_adi": name}) for name in [*local_names, "-"]
    ]
    rows = [
        (1, BASE_DATE, dataset, n, json.dumps(record))
        for n, (dataset, record) in enumerate(lines)
    ]
    append_rows(tmp_path, "substance_lines", rows * 2)
    licences = [(1, "imatinib mesilat + kafein"), (1, "azitromisin"), (1, None)]
    licences += [(2, "kodein"), (2, "klaritromisin")]
    append_rows(
        tmp_path,
        "licence_rows",
        [
            (site, BASE_DATE, n, "1", None, names, *[None] * 4)
            for n, (site, names) in enumerate(licences)
        ],
    )

    aligned_df = substance_name_alignment(spark, str(tmp_path))

    unlisted_names = (None, "kodein", "azitromisin")
    assert_rows_equal(
        aligned_df,
        [
            *[
                (1, name, name, *match, match[0] not in unlisted_names)
                for name, match in expected.items()
            ],
            (1, "caffeine / codeine", "caffeine", "kafein", "spelling", True),
            (1, "caffeine / codeine", "codeine", "kodein", "spelling", False),
        ],
    )
