"""JSON serialization and strict JSON parsing."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    floor,
    from_json,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    repeat,
    rtrim,
    struct,
    substr,
    to_json,
    unix_millis,
    when,
)
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from rxlists.functions.binding import column
from rxlists.functions.text import is_digits, matches_fully, strip

# Matches a JSON string (possibly unterminated), or a JSON number that is not in key position.
_STRING_OR_NUMBER = (
    r'(?s)"((?:[^"\\]++|\\.)*+)"?'
    r"|(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?!\s*:)"
)
_TAGGED_NUMBER = r"\A(-?)([0-9]++)\.?+([0-9]*+)[eE]?+([+-]?[0-9]*+):\z"
_SPACE = r"[ \t\r\n]*+"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}


def epoch_millis(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to epoch milliseconds as UTC, ignoring the session time zone."""
    elapsed = timestamp - lit("1970-01-01").cast("timestamp_ntz")
    return floor(elapsed.cast("decimal(20,6)") * 1000).cast("bigint")


def json_string(text: Column) -> Column:
    """Encode text as a JSON string, escaping only quotes, backslashes and control characters."""
    escaped = regexp_extract(to_json(array(text)), r"(?s)\[(.*)\]", 1)
    quote = lit('"')
    return when(text.rlike(r'["\\\x00-\x1f]'), escaped).otherwise(
        concat(quote, text, quote)
    )


def json_record(fields: Sequence[StructField]) -> Column:
    """Serialize the given columns of a typed row as a JSON object.

    Null fields are kept, dates and timestamps become epoch milliseconds, and floats are rounded to
    10 places. NaN and infinite values become null because JSON cannot represent them.
    """
    record = struct(*[_to_json_compatible(field).alias(field.name) for field in fields])
    return to_json(record, {"ignoreNullFields": "false"})


def parse_object(line: Column, keys: Sequence[str]) -> Column:
    """Parse a JSON line for ``is_single_object``, ``get_string_field`` and ``get_integer_field``.

    ``from_json`` alone does not distinguish 3 from "3" and ignores anything after the first value,
    so the line is tagged first: a string or key ``"a"`` becomes ``":a"``, a number ``3`` becomes
    ``"3:"``, and an ``end`` sentinel field is inserted before the final brace. For duplicate keys,
    the last value is used.
    """
    tagged = regexp_replace(line, _STRING_OR_NUMBER, '"$2:$1"')
    with_sentinel = regexp_replace(tagged, rf"\}}{_SPACE}\z", ',"end":true}')
    field_names = [*[f":{key}" for key in keys], "end", "malformed"]
    schema = StructType([StructField(name, StringType()) for name in field_names])
    return from_json(with_sentinel, schema, _STRICT_JSON_OPTIONS)


def is_single_object(line: Column, parsed: Column) -> Column:
    """Check whether ``line`` is exactly one JSON object, given its ``parse_object`` result."""
    is_empty_object = matches_fully(line, rf"{_SPACE}\{{{_SPACE}\}}{_SPACE}")
    return (parsed["end"].isNotNull() & parsed["malformed"].isNull()) | is_empty_object


def get_string_field(parsed: Column, key: str) -> Column:
    """Return the value of ``key`` if it is a JSON string, otherwise null."""
    tagged = parsed[f":{key}"]
    return when(tagged.startswith(":"), substr(tagged, lit(2)))


def get_integer_field(parsed: Column, key: str) -> Column:
    """Return the value of ``key`` as a bigint if it is integral (3, 3.0) or a string of digits."""
    digits = strip(get_string_field(parsed, key))
    tagged = parsed[f":{key}"]
    return when(is_digits(digits), digits.try_cast("bigint")).when(
        tagged.rlike(_TAGGED_NUMBER), _parse_tagged_integer(tagged)
    )


def _parse_tagged_integer(tagged: Column) -> Column:
    """Parse a tagged number if it is a 64-bit integer, checking its digits before any cast."""
    sign, integer_part, fraction, exponent = (
        regexp_extract(tagged, _TAGGED_NUMBER, group) for group in range(1, 5)
    )
    digits = rtrim(concat(integer_part, fraction), lit("0"))
    power = when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("bigint")
    n_zeros = power + length(integer_part) - length(digits)
    expanded = concat(sign, digits, repeat(lit("0"), n_zeros.cast("int")))
    return when(digits == "", 0).when(
        n_zeros.between(0, 18), expanded.try_cast("bigint")
    )


def _to_json_compatible(field: StructField) -> Column:
    value = column(field.name)
    if isinstance(field.dataType, TimestampType):
        return unix_millis(value)
    if isinstance(field.dataType, (TimestampNTZType, DateType)):
        return epoch_millis(value.cast("timestamp_ntz"))
    if isinstance(field.dataType, (FloatType, DoubleType)):
        return when(F.abs(value) < float("inf"), F.round(value, 10))
    return value
