"""Helpers for binding values and referencing columns in expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode_outer, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), body)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` so that it is evaluated once per row when selected as a column.

    Predicate pushdown inlines an ordinary column's expression into every downstream filter on it,
    which multiplies the cost of a regex. The optimizer does not inline generator output.
    """
    return explode_outer(array(value))


def quote_identifier(name: str) -> str:
    """Quote a column name so that Spark treats it literally, even with dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with this literal name."""
    return col(quote_identifier(name))
