"""Parsing of price strings."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract, regexp_replace, replace

from rxlists.functions.text import WHITE_SPACE_CLASS

PRICE_TYPE = "decimal(18,2)"

_DECIMAL_POINT_PATTERN = r"[0-9]++(?:\.[0-9]++)?"
_DECIMAL_COMMA_PATTERN = r"(?:[0-9]++|[0-9]{1,3}(?:\.[0-9]{3})++),[0-9]++"
_SPACE = WHITE_SPACE_CLASS + "*+"
_PRICE = rf"\A{_SPACE}({_DECIMAL_POINT_PATTERN}|{_DECIMAL_COMMA_PATTERN}){_SPACE}€?{_SPACE}\z"


def parse_price(text: Column | str) -> Column:
    """Parse ``1234.5`` or ``1.234,50``, with an optional euro suffix, rounding half up to cents.

    Signed values, ranges, words and amounts of 10^16 or more return null. Without a comma, a single
    point is always the decimal separator, so ``1.234`` is 1.23.
    """
    amount = regexp_extract(text, _PRICE, 1)
    ungrouped = regexp_replace(amount, r"\.(?=[0-9]{3}[.,])", "")
    return replace(ungrouped, lit(","), lit(".")).try_cast(PRICE_TYPE)
