"""Cleaning and column type inference for spreadsheet cells, stored as ``struct<kind, text>``.

``kind`` is blank, text, int, float, bool, datetime, time or error. It distinguishes the number 5
from the string "5".
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    instr,
    left,
    length,
    lit,
    ltrim,
    regexp_extract,
    rtrim,
    substr,
    translate,
    when,
)

from rxlists.functions.json_text import epoch_millis, json_string
from rxlists.functions.text import matches_fully, strip

# One bit flag per value type. A column's type mask is the bitwise OR of its values' flags.
_WHOLE, _FRACTION, _DATETIME, _BOOL, _TIME, _OTHER = (1 << bit for bit in range(6))


def is_filled(cell: Column) -> Column:
    """Return false if the cell is null, its kind is blank or null, or it has no text."""
    return ((cell["kind"] != "blank") & (cell["text"] != "")).eqNullSafe(True)


def filled_text(cell: Column) -> Column:
    """Return the text of a non-empty cell of any kind, otherwise null."""
    return when(is_filled(cell), cell["text"])


def type_evidence(cell: Column) -> Column:
    """Return the type flag of a non-null cell. Numeric strings count as numbers."""
    kind, text = cell["kind"], cell["text"]
    is_number = kind.isin("int", "float") | (
        (kind == "text") & matches_fully(text, r"[+-]?[0-9]++(?:\.[0-9]++)?")
    )
    return (
        when(is_number, when(text.contains("."), _FRACTION).otherwise(_WHOLE))
        .when(kind == "datetime", _DATETIME)
        .when(kind == "bool", _BOOL)
        .when(kind == "time", _TIME)
        .otherwise(_OTHER)
    )


def infer_column_type(
    is_pinned: Column, type_mask: Column, null_count: Column
) -> Column:
    """Infer a column's type name from its type mask, which is null if the column has no values.

    Integer columns with nulls are inferred as ``double``, and mixed-type columns as ``string``.
    """
    return (
        when(is_pinned, "pinned")
        .when(type_mask.isNull(), "empty")
        .when((type_mask == _WHOLE) & (null_count == 0), "long")
        .when(type_mask <= (_WHOLE | _FRACTION), "double")
        .when(type_mask == _DATETIME, "timestamp")
        .when(type_mask == _BOOL, "boolean")
        .when(type_mask == _TIME, "time")
        .otherwise("string")
    )


def clean_value(cell: Column, type_name: Column, keep_mixed: bool = False) -> Column:
    """Return the cleaned text of a non-null cell in a column of the given type.

    In a ``string`` column, non-text cells become null unless ``keep_mixed`` is set.
    """
    text = cell["text"]
    keep_as_text = type_name.isin("pinned", "time") | (
        (type_name == "string") & ((cell["kind"] == "text") | lit(keep_mixed))
    )
    return (
        when(keep_as_text, strip(text))
        .when(type_name.isin("long", "double"), plain_decimal(text))
        .when(
            type_name == "timestamp",
            epoch_millis(text.try_cast("timestamp_ntz")).cast("string"),
        )
        .when(type_name == "boolean", (text == "True").cast("string"))
    )


def plain_decimal(number: Column) -> Column:
    """Round a decimal string half up to 10 places, dropping any plus sign and redundant zeros.

    Rounding operates on the string, so numbers of any length are supported.
    """
    digits = ltrim(number, lit("+-"))
    truncated = concat(lit("0"), left(digits, instr(digits, ".") + 10))
    rounds_up = number.rlike(r"\.[0-9]{10}[5-9]")
    sign = when(
        number.rlike(r"\A-0*+(?:\.0{0,9}+)?[1-9]|\A-0*+\.0{10}[5-9]"), "-"
    ).otherwise("")
    magnitude = when(rounds_up, _increment_last_digit(truncated)).otherwise(digits)
    return concat(
        sign, regexp_extract(magnitude, r"0*([0-9]+(?:\.[0-9]{0,9}[1-9])?)", 1)
    )


def to_json_value(value: Column, type_name: Column) -> Column:
    """Serialize a cleaned value as JSON. Doubles get a decimal point so their type round-trips."""
    return (
        when(value.isNull(), "null")
        .when(type_name.isin("string", "pinned", "time"), json_string(value))
        .when((type_name == "double") & ~value.contains("."), concat(value, lit(".0")))
        .otherwise(value)
    )


def _increment_last_digit(digits: Column) -> Column:
    """Increment the last digit of a decimal string with a leading 0, propagating the carry."""
    prefix = rtrim(digits, lit("9."))
    carry_digits = substr(digits, length(prefix))
    incremented = translate(carry_digits, "0123456789", "1234567890")
    return concat(left(digits, length(prefix) - 1), incremented)
