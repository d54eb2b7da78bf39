r"""Detect personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass finds the anchors: at signs, URL schemes, digits and keywords. A small
parser then expands each anchor to the full entity and validates it.

Base spans are the leftmost, non-overlapping matches of the following patterns, per kind. A match
that fails validation is still consumed.

- ``email``: ``[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+``
- ``ip``: ``[0-9]+(\.[0-9]+){3}``, with no octet above 255
- ``card``: ``[0-9]([ -]?[0-9])+``, with 16 to 19 digits that pass the Luhn check
- ``phone``: ``\+[0-9][ ().0-9-]+[0-9]``, with 8 to 15 digits

The parsers also detect what these patterns miss: card and phone numbers adjacent to other numbers,
obfuscated and non-ASCII emails, IPv6 and street addresses, URL credentials, IBANs, and numbers
preceded by a keyword.
"""

from __future__ import annotations

import ipaddress
import string
from collections import defaultdict
from collections.abc import Callable
from functools import partial

import ahocorasick
import regex
from pyspark.sql import DataFrame

from rxlists.llm.spans import Span, find_spans, mask_spans

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "iban", "account", "identity", "address")

# A parser takes the text, the anchor's start and end, and the offset it has consumed up to (floor).
# It returns the new consumed offset and the spans it found.
ParseResult = tuple[int, list[Span]]
Parser = Callable[[str, int, int, int], ParseResult]

_LETTER = r"\p{Latin}\p{Greek}\p{Cyrillic}\p{M}"
_OBFUSCATED_DOT = r"(?:\.| ?[\[({](?i:dot)[\])}] ?)"
_KEYWORD_SEPARATOR = (
    r"(?i:[ .:#=]{0,3}(?:number|numarası|no|nr|id)\b)?[ .:#=]{0,4}(?:is )?"
)

# Patterns that start with (?r) match backward from the anchor.
_LOCAL_PART = regex.compile(r"(?r)[A-Za-z0-9._%+-]+")
_DOMAIN = regex.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_UNICODE_LOCAL_PART = regex.compile(rf"(?r)[{_LETTER}0-9._%+-]{{1,64}}")
_UNICODE_DOMAIN = regex.compile(rf"[{_LETTER}0-9-]++(?:\.[{_LETTER}0-9-]++)++")
_OBFUSCATED_LOCAL_PART = regex.compile(rf"(?r)[{_LETTER}0-9._%+-]{{1,64}} ?")
_OBFUSCATED_DOMAIN = regex.compile(
    rf" ?[A-Za-z0-9-]++(?:{_OBFUSCATED_DOT}[A-Za-z0-9-]++)++"
)
_LOGIN = regex.compile(r"[^\s/@]{1,256}+(?=@\w)")
_IPV4_CANDIDATE = regex.compile(r"[0-9]++(?:\.[0-9]++){0,3}")
_IPV6_HEAD = regex.compile(r"(?r)(?<![\w:])[0-9A-Fa-f]{0,4}")
_IPV6_TAIL = regex.compile(r"[0-9A-Fa-f:]*+")
_DIGIT_GROUPS = regex.compile(r"([0-9]++)(?:[ -]([0-9]++))*+")
_INTERNATIONAL_PHONE = regex.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_PHONE_GROUP_END = regex.compile(r"[0-9](?=[().-]* )")
_IBAN_COUNTRY_CODE = regex.compile(r"(?r)\b[A-Z]{2}")
_IBAN_TAIL = regex.compile(
    r"[0-9]{2}(?:([A-Z0-9]{11,30})\b|(?: ([A-Z0-9]{1,4})\b){3,8})"
)
_HOUSE_NUMBER_AND_STREET = regex.compile(
    r"(?r)\b[0-9]{1,5}[A-Za-z]?(?: \p{Lu}[\p{L}.'-]{0,30}){1,4}"
)
_WORD_BOUNDARY = regex.compile(r"\b")

# Digit group lengths of printed payment card numbers.
_CARD_LAYOUTS = (
    (4, 4, 4, 4, 3),
    (4, 4, 4, 4),
    (4, 6, 5),
    (19,),
    (18,),
    (17,),
    (16,),
    (15,),
)

# Words that end a street name.
_STREET_SUFFIXES = ("street", "avenue", "road", "boulevard", "lane", "drive")

# Each rule is (PII kind, preceding keywords, number pattern).
_KEYWORD_RULES = (
    (
        "phone",
        ("tel:", "tel.", "sms:", "phone", "telephone", "telefon", "mobile", "fax"),
        r"\(?[0-9](?:[ ().-]{0,2}[0-9]){6,14}",
    ),
    ("account", ("account", "acct", "routing", "hesap"), r"[0-9](?:[ -]?[0-9]){5,19}"),
    (
        "identity",
        ("ssn", "social security"),
        r"(?!000|666|9)[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}",
    ),
    ("identity", ("tckn", "kimlik"), r"[1-9][0-9]{9}[02468]"),
    ("identity", ("passport", "pasaport"), r"[A-Z]{0,2}[0-9]{6,9}"),
)


def find_pii(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and its PII ``spans``, sorted by ``KINDS`` order and then by start offset.

    Returns one row per input row, including duplicates and rows with a null ID. Texts of any length
    are scanned in full in linear time; null and empty texts have no spans. No shuffle is required.
    """
    return find_spans(documents, scan_texts)


def redact_pii(documents: DataFrame, length_column: str | None = None) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``[EMAIL]``, keeping all rows and columns.

    Rows without PII, including those with null text, are unchanged. In redacted rows,
    ``length_column`` is set to the new character count.
    """
    return mask_spans(documents, scan_texts, length_column)


def scan_texts(texts: list[str]) -> list[list[Span]]:
    """Return the PII spans found in each text."""
    automaton = _build_anchor_automaton()
    return [_scan(text, automaton) for text in texts]


def _scan(text: str, automaton: ahocorasick.Automaton) -> list[Span]:
    # Unlike str.lower, this preserves character offsets.
    lowered = text.encode("ascii", "replace").lower().decode()
    consumed_offsets: dict[Parser, int] = defaultdict(int)
    spans_by_key: dict[tuple[int, int, int], Span] = {}
    for last_index, (length, parsers) in automaton.iter(lowered):
        start = last_index + 1 - length
        for parse in parsers:
            if start >= consumed_offsets[parse]:
                consumed_offsets[parse], spans = parse(
                    text, start, last_index + 1, consumed_offsets[parse]
                )
                for span in spans:
                    key = (KINDS.index(span.kind), span.start, span.end)
                    spans_by_key[key] = max(span, spans_by_key.get(key, span))
    return [spans_by_key[key] for key in sorted(spans_by_key)]


def _build_anchor_automaton() -> ahocorasick.Automaton:
    parse_obfuscated_email = partial(
        _parse_email, _OBFUSCATED_LOCAL_PART, _OBFUSCATED_DOMAIN, False
    )
    parsers: dict[str, list[Parser]] = {
        "@": [
            partial(_parse_email, _LOCAL_PART, _DOMAIN, True),
            partial(_parse_email, _UNICODE_LOCAL_PART, _UNICODE_DOMAIN, False),
        ],
        "://": [_parse_login],
        "+": [_parse_phone],
        ":": [_parse_ipv6],
        **{digit: [_parse_ipv4, _parse_card, _parse_iban] for digit in string.digits},
        **{at_sign: [parse_obfuscated_email] for at_sign in ("[at]", "(at)", "{at}")},
        **{f" {suffix}": [_parse_street_address] for suffix in _STREET_SUFFIXES},
    }
    for kind, keywords, pattern in _KEYWORD_RULES:
        parser = partial(
            _parse_after_keyword,
            kind,
            regex.compile(rf"{_KEYWORD_SEPARATOR}({pattern})\b"),
        )
        parsers.update({keyword: [parser] for keyword in keywords})
    automaton = ahocorasick.Automaton()
    for anchor, anchor_parsers in parsers.items():
        automaton.add_word(anchor, (len(anchor), anchor_parsers))
    automaton.make_automaton()
    return automaton


def _parse_email(
    mailbox: regex.Pattern,
    domain: regex.Pattern,
    base: bool,
    text: str,
    start: int,
    end: int,
    floor: int,
) -> ParseResult:
    local_match = mailbox.match(text, floor, start)
    domain_match = domain.match(text, end)
    if not (local_match and domain_match):
        return floor, []
    return domain_match.end(), [
        Span("email", local_match.start(), domain_match.end(), base)
    ]


def _parse_login(text: str, start: int, end: int, floor: int) -> ParseResult:
    login = _LOGIN.match(text, end)
    return (login.end(), [Span("login", *login.span())]) if login else (floor, [])


def _parse_ipv4(text: str, start: int, end: int, floor: int) -> ParseResult:
    match = _IPV4_CANDIDATE.match(text, start)
    octets = [octet.lstrip("0") for octet in match[0].split(".")]
    is_valid = len(octets) == 4 and all(
        (len(octet), octet) <= (3, "255") for octet in octets
    )
    return match.end(), [Span("ip", *match.span(), True)] if is_valid else []


def _parse_ipv6(text: str, start: int, end: int, floor: int) -> ParseResult:
    head = _IPV6_HEAD.match(text, floor, start)
    if not head:
        return end, []
    stop = _IPV6_TAIL.match(text, end).end()
    address = text[head.start() : stop]
    # With fewer than three groups, this is more likely scope resolution in code, such as "a::b".
    if sum(map(bool, address.split(":"))) < 3:
        return stop, []
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return stop, []
    return stop, [Span("ip", head.start(), stop)]


def _parse_card(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Match a full run of digit groups as a card, falling back to groups that fit a card layout."""
    match = _DIGIT_GROUPS.match(text, start)
    digits = _extract_digits(match[0])
    if 16 <= len(digits) <= 19 and _passes_luhn(digits):
        return match.end(), [Span("card", *match.span(), True)]
    groups = match.spans(1) + match.spans(2) if len(digits) >= 15 else []
    group_lengths = tuple(stop - group_start for group_start, stop in groups)
    spans, consumed_offset = [], start
    for index, (group_start, _) in enumerate(groups):
        for layout in _CARD_LAYOUTS:
            if (
                group_start >= consumed_offset
                and group_lengths[index : index + len(layout)] == layout
            ):
                stop = groups[index + len(layout) - 1][1]
                if text[group_start] in "23456" and _passes_luhn(
                    _extract_digits(text[group_start:stop])
                ):
                    spans.append(Span("card", group_start, stop))
                    consumed_offset = stop
    return match.end(), spans


def _parse_phone(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Match an international phone number, falling back to its longest valid prefix of groups."""
    match = _INTERNATIONAL_PHONE.match(text, start)
    if not match:
        return floor, []
    if 8 <= len(_extract_digits(match[0])) <= 15:
        return match.end(), [Span("phone", *match.span(), True)]
    spans = []
    for boundary in _PHONE_GROUP_END.finditer(text, *match.span()):
        n_digits = len(_extract_digits(text[start : boundary.end()]))
        if n_digits > 15:
            break
        if n_digits >= 8:
            spans = [Span("phone", start, boundary.end())]
    return match.end(), spans


def _parse_iban(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Match a country code and the longest run of groups that passes the ISO 13616 checksum."""
    country = _IBAN_COUNTRY_CODE.match(text, floor, start)
    tail = country and _IBAN_TAIL.match(text, start)
    for stop in reversed(tail.ends(1) + tail.ends(2)) if tail else []:
        iban = text[country.start() : stop].replace(" ", "")
        number = int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4]))
        if len(iban) >= 15 and number % 97 == 1:
            return stop, [Span("iban", country.start(), stop)]
    return floor, []


def _parse_street_address(text: str, start: int, end: int, floor: int) -> ParseResult:
    match = _HOUSE_NUMBER_AND_STREET.match(text, floor, start)
    if not (match and _WORD_BOUNDARY.match(text, end)):
        return floor, []
    return end, [Span("address", match.start(), end)]


def _parse_after_keyword(
    kind: str, form: regex.Pattern, text: str, start: int, end: int, floor: int
) -> ParseResult:
    match = _WORD_BOUNDARY.match(text, start) and form.match(text, end)
    return (match.end(), [Span(kind, *match.span(1))]) if match else (floor, [])


def _extract_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0
