"""Validation and parsing of barcodes, drug class (ATC) codes and licence dates."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    floor,
    regexp_replace,
    substring,
    upper,
    when,
    year,
)

from rxlists.functions.text import matches_fully

# Prefix length of each of the five ATC levels.
ATC_LEVEL_LENGTHS = (1, 3, 4, 5, 7)

_MILLIS_PER_DAY = 86_400_000


def is_valid_barcode(barcode: Column) -> Column:
    """Check for a valid EAN-13: 13 digits with a correct check digit. False for null."""
    checksum = sum(
        substring(barcode, position, 1).try_cast("int") * (1 if position % 2 else 3)
        for position in range(1, 14)
    )
    return (matches_fully(barcode, "[0-9]{13}") & (checksum % 10 == 0)).eqNullSafe(True)


def is_atc_code(code: Column) -> Column:
    """Check for a full ATC code such as ``N02BE01``, ignoring case. False for null."""
    return matches_fully(code, "[A-Za-z][0-9]{2}[A-Za-z]{2}[0-9]{2}").eqNullSafe(True)


def atc_main_group(code: Column) -> Column:
    """Return the first letter of an ATC code if its first two levels are valid, otherwise null."""
    return when(code.rlike(r"\A[A-Za-z][0-9]{2}"), upper(substring(code, 1, 1)))


def licence_date(text: Column) -> Column:
    """Parse epoch milliseconds or ``dd.MM.yyyy`` as a date. Null if invalid or not in 1900-2099."""
    millis = when(matches_fully(text, "-?0*[0-9]{1,13}"), text.try_cast("bigint"))
    from_millis = date_from_unix_date(floor(millis / _MILLIS_PER_DAY).cast("int"))
    from_text = when(
        matches_fully(text, r"[0-9]{2}\.[0-9]{2}\.[0-9]{4}"),
        regexp_replace(text, r"(..)\.(..)\.(....)", "$3-$2-$1").try_cast("date"),
    )
    date = coalesce(from_millis, from_text)
    return when(year(date).between(1900, 2099), date)
