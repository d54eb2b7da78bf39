"""Editions of the exported lists. An edition is all rows of one ``(site_id, published_at)``."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from rxlists.functions.text import is_digits, strip, strip_or_null
from rxlists.operators.common.joins import salted_join
from rxlists.operators.common.ordered import first_row_per_group, scan_in_order
from rxlists.operators.sheets.named_tables import get_string_columns

EDITION_KEY = ["site_id", "published_at"]


def filter_barcoded_rows(rows: DataFrame) -> DataFrame:
    """Keep product rows (those with an all-digit barcode), trimming strings and nulling blanks."""
    product_rows = rows.filter(is_digits(strip("barkod")))
    return product_rows.withColumns(
        {name: strip_or_null(name) for name in get_string_columns(rows)}
    )


def deduplicate_products(rows: DataFrame, *detail_columns: str) -> DataFrame:
    """Deduplicate by edition and barcode, keeping ``detail_columns`` from the lowest ``row_idx``."""
    product_rows = filter_barcoded_rows(
        rows.select(*EDITION_KEY, "barkod", "row_idx", *detail_columns)
    )
    return first_row_per_group(product_rows, [*EDITION_KEY, "barkod"], ["row_idx"])


def filter_latest_edition(
    rows: DataFrame, keys: Sequence[str] = ("site_id",), position: str = "row_idx"
) -> DataFrame:
    """Return the rows of the latest edition per ``keys`` (per site by default)."""
    latest = rows.groupBy(*keys).agg(F.max("published_at").alias("published_at"))
    return salted_join(rows, latest, [*keys, "published_at"], [position], "left_semi")


def detect_edition_changes(
    rows: DataFrame, state: Column, agg_func: Callable[[Column], Column]
) -> DataFrame:
    """Return the barcodes whose state changed between a site's consecutive editions.

    ``agg_func`` aggregates the ``state`` of a barcode's rows within an edition. The result has the
    edition key, ``barkod``, ``previous_at``, ``old`` and ``new``; a state is null where the barcode
    isn't listed. ``previous_at`` is null for a site's first edition. Editions without any barcodes
    are still compared.

    Each row is emitted as new for its own edition and as old for the next, so a single aggregation
    by edition and barcode compares all editions of all sites.
    """
    published_at = col("published_at")
    editions = scan_in_order(
        rows.select(*EDITION_KEY).distinct(),
        keys=["site_id"],
        order=["published_at"],
        previous={"previous_at": published_at},
        following={"next_at": published_at},
    )
    product_rows = filter_barcoded_rows(
        salted_join(rows, editions, EDITION_KEY, spread_by=["row_idx"])
    )
    stack_expr = (
        "stack(2, published_at, previous_at, true, next_at, published_at, false)"
    )
    stacked = product_rows.withColumn("state", state).selectExpr(
        "site_id",
        "barkod",
        "state",
        f"{stack_expr} AS (published_at, previous_at, is_new)",
    )
    is_new = col("is_new")
    return (
        stacked.filter(published_at.isNotNull())
        .groupBy(*EDITION_KEY, "barkod", "previous_at")
        .agg(
            agg_func(when(~is_new, col("state"))).alias("old"),
            agg_func(when(is_new, col("state"))).alias("new"),
        )
        .filter("NOT old <=> new")
    )


def join_editions_as_of(rows: DataFrame, **others: DataFrame) -> DataFrame:
    """For each edition of ``rows``, add the site's as-of publication time for each of ``others``.

    The as-of join runs on edition keys only, so that the full rows can then be equi-joined.
    """
    editions = rows.select(*EDITION_KEY, lit(len(others)).alias("list"))
    for list_idx, other in enumerate(others.values()):
        editions = editions.unionByName(
            other.select(*EDITION_KEY, lit(list_idx).alias("list"))
        )
    published_at_by_list = {
        name: when(col("list") == list_idx, col("published_at"))
        for list_idx, name in enumerate(others)
    }
    as_of_editions = scan_in_order(
        editions.distinct(), ["site_id"], ["published_at", "list"], published_at_by_list
    )
    return as_of_editions.filter(col("list") == len(others)).drop("list")
