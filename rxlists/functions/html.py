"""Extract anchors and their attributes from captured HTML.

Listing pages are rarely well-formed, which rules out Spark's XPath functions. The patterns use
possessive quantifiers, so a page is scanned once from left to right without backtracking.
"""

import json
import re
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    conv,
    format_string,
    from_json,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substring,
    transform,
    when,
)

from rxlists.functions.binding import let
from rxlists.functions.text import WHITE_SPACE_CLASS

_NAME_END = r"(?![^\s/>=])"
_VALUE = r"""(?:"[^"]*+"?+|'[^']*+'?+|[^\s>]*+)"""
_ATTRIBUTE = rf"[\s/]*+[^\s/>][^\s/>=]*+(?:\s*+=\s*+{_VALUE})?+"
_ATTRIBUTES = rf"(?:{_ATTRIBUTE})*+[\s/]*+"

# Matches one skippable token: text, a comment, a script or style block, or any other tag.
_HTML_TOKEN = "|".join(
    [
        r"[^<]++",
        r"<!--(?:-?>|.*?(?:--!?>|\z))",
        rf"<(?i:script)(?=[\s/>]){_ATTRIBUTES}.*?(?:(?=</(?i:script)[\s/>])|\z)",
        rf"<(?i:style)(?=[\s/>]){_ATTRIBUTES}.*?(?:(?=</(?i:style)[\s/>])|\z)",
        rf"<(?:/?[A-Za-z][^\s/>]*+(?:>|{_ATTRIBUTES})|[!?/][^>]*+)?+",
    ]
)

# Tokenizes a value into HTML entities and plain text. As in browsers, a named entity without its
# semicolon is not decoded when followed by "=", which keeps "?a=1&copy=2" intact.
_ENTITY_OR_TEXT = r"&#[0-9]++;?|&#[xX][0-9a-fA-F]++;?|&[A-Za-z0-9]*+[;=]?|[^&]++"
_NAMED_ENTITIES = json.dumps({f"&{name}": text for name, text in html5.items()})
_WINDOWS_1252 = "".join(
    bytes([code]).decode("cp1252", errors="ignore") or chr(code)
    for code in range(0x80, 0xA0)
)


def find_anchors(html: Column | str, extension: str = "") -> Column:
    """Return the attribute text of each anchor whose ``href`` contains ``extension``, in order.

    Markup inside comments, scripts, styles and attribute values is ignored.
    """
    return regexp_extract_all(html, lit(r"\G" + _next_anchor_pattern(extension)), 1)


def find_first_anchor(html: Column | str, extension: str = "") -> Column:
    """Return the first ``find_anchors`` match, or '' if none. Scanning stops at that match."""
    return regexp_extract(html, r"\A" + _next_anchor_pattern(extension), 1)


def get_raw_attribute(anchor: Column | str, name: str) -> Column:
    """Return the undecoded value of the anchor's first ``name`` attribute, or '' if missing."""
    value_pattern = r"""\s*+=\s*+["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""
    return regexp_extract(
        anchor, r"\A" + _skip_to_attribute_pattern(name) + value_pattern, 1
    )


def is_hidden(anchor: Column) -> Column:
    """Check whether the anchor is hidden by its own ``hidden`` attribute or inline style."""
    style = let(get_raw_attribute(anchor, "style"), decode_characters)
    compact_style = regexp_replace(style, f"{WHITE_SPACE_CLASS}+", "")
    return anchor.rlike(r"\A" + _skip_to_attribute_pattern("hidden|style")) & (
        anchor.rlike(r"\A" + _skip_to_attribute_pattern("hidden"))
        | compact_style.rlike("(?i)display:none|visibility:hidden")
    )


def decode_characters(text: Column) -> Column:
    """Decode named and numeric HTML entities in an attribute value."""
    entity_map = from_json(lit(_NAMED_ENTITIES), "map<string,string>")

    def decode_token(token: Column) -> Column:
        return when(
            token.startswith("&#"), let(_parse_code_point(token), _decode_code_point)
        ).otherwise(coalesce(when(token.startswith("&"), entity_map[token]), token))

    tokens = regexp_extract_all(text, lit(_ENTITY_OR_TEXT), 0)
    return when(
        text.contains("&"), array_join(transform(tokens, decode_token), "")
    ).otherwise(text)


def _next_anchor_pattern(extension: str) -> str:
    """Build a regex that skips tokens up to the next anchor with ``extension`` in its ``href``."""
    extension_pattern = "".join(map(_char_or_entity_pattern, extension))
    href_pattern = rf"""{_skip_to_attribute_pattern("href")}\s*+=\s*+(?:"[^"]*?|'[^']*?|(?!["'])[^\s>]*?){extension_pattern}"""
    return rf"(?s)(?:(?!<[aA](?=[\s/]){href_pattern})(?:{_HTML_TOKEN}))*+<[aA]({_ATTRIBUTES})>"


def _skip_to_attribute_pattern(name: str) -> str:
    """Build a regex that skips attributes up to the first one called ``name``."""
    name_pattern = rf"[\s/]*+(?i:{name}){_NAME_END}"
    return rf"(?:(?!{name_pattern}){_ATTRIBUTE})*+{name_pattern}"


def _char_or_entity_pattern(character: str) -> str:
    """Build a regex that matches a character either literally or as any HTML entity for it."""
    code = ord(character)
    numeric = [f"&#0*{code}(?![0-9]);?+", f"(?i:&#x0*{code:x}(?![0-9a-f]));?+"]
    named = [f"&{name}" for name, text in html5.items() if text == character]
    return "(?:" + "|".join([re.escape(character), *numeric, *named]) + ")"


def _parse_code_point(entity: Column) -> Column:
    """Parse the number in ``&#252;`` or ``&#xFC;``. Null if it is too long to be a code point."""
    digits = regexp_extract(entity, r"&#[xX]?0*([0-9a-fA-F]{1,7});?\z", 1)
    return (
        when(entity.rlike("[xX]"), conv(digits, 16, 10))
        .otherwise(digits)
        .try_cast("int")
    )


def _decode_code_point(code: Column) -> Column:
    is_scalar = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    return (
        when(code.between(0x80, 0x9F), substring(lit(_WINDOWS_1252), code - 0x7F, 1))
        .when(is_scalar, format_string("%c", code))
        .otherwise("�")
    )
