"""Unit tests for column functions on hand-picked cases. Malformed inputs are synthetic."""

import json
from collections.abc import Callable, Iterable
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Column
from pyspark.sql.functions import col, concat, format_string, lit, transform

from rxlists.functions import (
    cells,
    codes,
    html,
    json_text,
    prices,
    substances,
    text,
    urls,
)


@pytest.fixture(scope="module")
def evaluate(spark) -> Callable[..., dict]:
    """Return a helper that applies a column function and maps each input string to its result."""

    def apply_function(
        func: Callable[[Column], Column], texts: Iterable[str | None]
    ) -> dict:
        df = spark.createDataFrame(
            pa.table({"text": pa.array(list(texts), pa.string())})
        )
        return dict(df.repartition(1).select("text", func(col("text"))).collect())

    return apply_function


def test_strip_matches_python_for_all_code_points_below_surrogates(evaluate):
    texts = [f"{chr(code_point)}a b{chr(code_point)}" for code_point in range(0xD800)]
    assert evaluate(text.strip, texts) == {item: item.strip() for item in texts}


def test_fold_and_normalize_header(evaluate):
    assert evaluate(text.fold, ["Şifa İlaç, 5µg ıé"]) == {
        "Şifa İlaç, 5µg ıé": "SIFAILAC5GI"
    }
    cases = {"\xa0Etkin  Madde\n": "ETKIN  MADDE", "İlaç Adı": "İLAÇ ADI"}
    assert evaluate(text.normalize_header, cases) == cases


def test_resolve_href_matches_rfc_3986_examples(evaluate):
    cases = {
        "g:h": "g:h",
        "g": "http://a/b/c/g",
        "./g": "http://a/b/c/g",
        "/g": "http://a/g",
        "//g": "http://g",
        "?y": "http://a/b/c/d;p?y",
        "#s": "http://a/b/c/d;p?q#s",
        "": "http://a/b/c/d;p?q",
        ".": "http://a/b/c/",
        "..": "http://a/b/",
        "../..": "http://a/",
        "../../../../g": "http://a/g",
        "/../g": "http://a/g",
        "g..": "http://a/b/c/g..",
        "..g": "http://a/b/c/..g",
        "./g/.": "http://a/b/c/g/",
        "g;x=1/../y": "http://a/b/c/y",
        "g?y/../x": "http://a/b/c/g?y/../x",
        "g#s/./x": "http://a/b/c/g#s/./x",
        "g//h/../i": "http://a/b/c/g//i",
        "http:g": "http:g",
        "a%20ü b": "http://a/b/c/a%20ü b",
    }
    base_url = lit("http://a/b/c/d;p?q#f")
    assert evaluate(lambda href: urls.resolve_href(base_url, href), cases) == cases


def test_decodes_html_character_references(evaluate):
    cases = {
        "&amp;amp;&lt;": "&amp;<",
        "&scedil;&Idot;&#287;&#x1F600;&#0000252": "şİğ😀ü",
        "?a=1&copy=2&copy &b;&": "?a=1&copy=2© &b;&",
        "&#128;&#0;&#xD800;&#99999999999;&#;": "€���&#;",
    }
    assert evaluate(html.decode_characters, cases) == cases


def test_find_anchors_handles_malformed_html(evaluate):
    cases = {
        "<a href=1><!-- <a href=2>": ["1"],
        "<a href=1><script><a href=2>": ["1"],
        "<a href=1><a href=2": ["1"],
        '<a href=1><p title="><a href=2>': ["1"],
        "<script><!--</script><a href=1>-->": ["1"],
        "<!--<script>--><a href=1></script>": ["1"],
        "<scripted><<a/href=1/></a href=2>": ["1/"],
        "<p class=it's><a href=a'b=c title=it's>": ["a'b=c"],
        "<a title=' href=no' hreflang=tr href='1'><a href href=2>": ["1"],
        "<p a='1'>x" * 50_000
        + "<a "
        + "b=1 " * 50_000
        + "href=1>"
        + "<" * 50_000: ["1"],
    }

    def extract_hrefs(page: Column) -> Column:
        return transform(
            html.find_anchors(page),
            lambda anchor: html.get_raw_attribute(anchor, "href"),
        )

    assert list(map(evaluate(extract_hrefs, cases).get, cases)) == list(cases.values())


def test_find_first_anchor_matches_extension_only_in_decoded_href(evaluate):
    cases = {
        "<a href='a&period;&#120ls&#X78;'>": True,
        "<a href='a.xls&#1200;'>": False,
        "<a href='a&amp;#46;xlsx'>": False,
        "<a href=a.XLSX title=.xlsx>": False,
        "<a href=''.xlsx>.xlsx": False,
        "<a href=a href=b.xlsx>": False,
    }
    assert (
        evaluate(lambda page: html.find_first_anchor(page, ".xlsx") != "", cases)
        == cases
    )


def test_plain_decimal(evaluate):
    cases = {
        "+007": "7",
        "100": "100",
        "-0.00000000004": "0",
        "0.00000000005": "0.0000000001",
        "-1.50": "-1.5",
        "9.99999999999": "10",
        "00" + "9" * 40 + ".50": "9" * 40 + ".5",
    }
    assert evaluate(cells.plain_decimal, cases) == cases


def test_parse_price(evaluate):
    cases = {
        "1.234": Decimal("1.23"),
        "1.234,505\xa0€ ": Decimal("1234.51"),
        "0." + "0" * 60 + "9": Decimal("0"),
        "0" * 60 + "1": Decimal("1"),
        "1,234.50": None,
        "1e3": None,
        "10000000000000000": None,
    }
    assert evaluate(prices.parse_price, cases) == cases


def test_barcode_validation_and_licence_date_parsing(evaluate):
    barcodes = {
        "4006381333931": True,
        "4006381333932": False,
        "400638133393": False,
        None: False,
    }
    assert evaluate(codes.is_valid_barcode, barcodes) == barcodes
    dates = {
        "-1": date(1969, 12, 31),
        "29.02.2000": date(2000, 2, 29),
        "29.02.1900": None,
    }
    assert evaluate(codes.licence_date, dates) == dates


@pytest.mark.parametrize(
    ("foreign", "local"),
    [
        ("Cyclophosphamide", "SİKLOFOSFAMİD"),
        ("methotrexate sodium", "metotreksat"),
        ("hydroxychloroquine sulphate", "hidroksiklorokin sülfat"),
        ("Warfarinum", "varfarin (susuz)"),
        ("potassium chloride", "POTASYUM KLORÜR"),
    ],
)
def test_foreign_substance_name_matches_local_name_phonetically(
    evaluate, foreign, local
):
    def get_base_name(name: Column) -> Column:
        words = substances.active_ingredient_words(substances.tokenize_substance(name))
        return concat(
            substances.phonetic_part(words), substances.exact_match_part(words)
        )

    local_key = evaluate(
        lambda name: substances.sound_key(get_base_name(name)), [local]
    )[local]

    assert len(local_key) > 5
    assert (
        local_key
        in evaluate(
            lambda name: substances.phonetic_variants(get_base_name(name)), [foreign]
        )[foreign]
    )


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(), min_size=30))
def test_json_string_round_trip(evaluate, texts):
    encoded = evaluate(json_text.json_string, [*texts, 'ü/"\n'])
    assert all(json.loads(encoded[item]) == item for item in texts)
    assert encoded['ü/"\n'] == r'"ü/\"\n"'


def test_to_json_record(spark):
    df = spark.createDataFrame(
        [
            (
                None,
                "ü/",
                datetime(2020, 1, 15),
                date(1969, 12, 31),
                1 / 3,
                float("nan"),
                3.0,
            )
        ],
        "`a.b` string, b string, c timestamp_ntz, d date, e double, f double, g double",
    )
    assert df.select(json_text.json_record(df.schema.fields)).first()[0] == (
        '{"a.b":null,"b":"ü/","c":1579046400000,"d":-86400000,"e":0.3333333333,"f":null,"g":3.0}'
    )


@pytest.mark.parametrize("n_digits", [4, 28, 29, 40])
def test_plain_decimal_rounds_consistently_across_digit_counts(evaluate, n_digits):
    ones, nines, zeros = (digit * n_digits for digit in "190")
    cases = {
        f"{ones}.00000000006": f"{ones}.0000000001",
        f"+00{ones}.12345678904999": f"{ones}.123456789",
        f"-{nines}.99999999995": f"-1{zeros}",
        f"1{zeros}.0199999999501": f"1{zeros}.02",
        f"1{zeros}.000": f"1{zeros}",
        f"-{zeros}.00000000005": "-0.0000000001",
        f"-{zeros}.00000000004": "0",
        f"-{zeros}.5": "-0.5",
        f"-{zeros}": "0",
    }
    assert evaluate(cells.plain_decimal, cases) == cases


def test_get_integer_field_accepts_only_exact_64_bit_integers(evaluate):
    cases = {
        "3e0000": 3,
        "-0.0": 0,
        "0e99999999999": 0,
        "1200E-2": 12,
        "0.0012e+4": 12,
        "3." + "0" * 60: 3,
        "1" + "0" * 1200 + "e-1200": 1,
        "-9223372036854775808.0": -(2**63),
        "9223372036854775808": None,
        "3.0000000000000000001": None,
        "1e19": None,
        "1e99999999999": None,
        "12e-1": None,
    }

    def parse_integer(number: Column) -> Column:
        parsed = json_text.parse_object(format_string('{"n":%s}', number), ["n"])
        return json_text.get_integer_field(parsed, "n")

    assert evaluate(parse_integer, cases) == cases
