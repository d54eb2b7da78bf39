"""String trimming, normalization and pattern matching."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    rlike,
    translate,
    upper,
)

# Unicode whitespace. Spark's ``trim`` removes only U+0020, and would leave the line breaks and
# non-breaking spaces that are common in spreadsheets.
WHITE_SPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())
WHITE_SPACE_CLASS = r"[\t-\r\x1c-\x20\x85\p{Z}]"

# Turkish letters and their uppercase ASCII equivalents.
TURKISH_LETTERS = "çğıöşüÇĞİÖŞÜ"
ASCII_LETTERS = "CGIOSUCGIOSU"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def strip_or_null(text: Column | str) -> Column:
    """Strip whitespace, returning null if the result is empty."""
    return nullif(strip(text), lit(""))


def ascii_upper(text: Column | str) -> Column:
    """Convert Turkish letters and a-z to uppercase ASCII, leaving other characters unchanged."""
    return translate(
        text,
        TURKISH_LETTERS + string.ascii_lowercase,
        ASCII_LETTERS + string.ascii_uppercase,
    )


def fold(text: Column | str) -> Column:
    """Normalize a name to A-Z and digits so matching ignores case, diacritics and punctuation."""
    return regexp_replace(ascii_upper(text), "[^A-Z0-9]+", "")


def fold_or_null(text: Column | str) -> Column:
    """Normalize with ``fold``, returning null if the result is empty."""
    return nullif(fold(text), lit(""))


def words(text: Column | str) -> Column:
    """Split text into normalized words, preserving order."""
    return regexp_extract_all(ascii_upper(text), lit("[A-Z0-9]+"), 0)


def normalize_header(text: Column | str) -> Column:
    """Strip and uppercase regardless of locale: both dotted and dotless ``i`` become ``I``."""
    return upper(strip(text))


def matches_fully(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches a regular expression."""
    return rlike(text, lit(rf"\A(?:{pattern})\z"))


def is_digits(text: Column | str) -> Column:
    """Check whether the string consists of one or more ASCII digits."""
    return matches_fully(text, "[0-9]+")
