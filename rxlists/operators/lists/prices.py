"""Price list operators. The list has no barcodes, so drugs are keyed by site and trimmed name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    greatest,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    log10,
    struct,
    trunc,
    when,
)

from rxlists.functions.binding import evaluate_once
from rxlists.functions.prices import PRICE_TYPE, parse_price
from rxlists.functions.text import fold, strip_or_null
from rxlists.operators.common.aggregates import merge_salt
from rxlists.operators.common.ordered import (
    first_row_per_group,
    last_row_per_group,
    scan_in_order,
)
from rxlists.operators.lists.editions import EDITION_KEY
from rxlists.specs import NULL_TOKENS

DRUG_KEY = ["site_id", "ilac_adi"]

# A corrected price is accepted if it is within this percentage of the previous or next price.
NEAR_PERCENT = 25

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# The KLL sketch is exact up to this many values. Beyond that, its rank error is about 0.05%.
QUANTILE_SKETCH_SIZE = 8192


def parse_prices(price_rows: DataFrame) -> DataFrame:
    """Parse each distinct row's ``price`` and mark it as ``ok``, ``missing`` or ``invalid``."""
    raw_col = "gercek_kaynak_fiyat"
    status = (
        when(col("price").isNotNull(), "ok")
        .when(strip_or_null(raw_col).isNull(), "missing")
        .otherwise("invalid")
    )
    rows = price_rows.select(*EDITION_KEY, "row_idx", raw_col).distinct()
    return (
        rows.withColumn("price", evaluate_once(parse_price(raw_col)))
        .withColumn("status", status)
        .drop(raw_col)
    )


def filter_priced_rows(price_rows: DataFrame) -> DataFrame:
    """Return cleaned rows with a name and a positive price. Stateless, so it supports streaming."""
    rows = price_rows.select(
        *EDITION_KEY,
        "row_idx",
        strip_or_null("ilac_adi").alias("ilac_adi"),
        strip_or_null("firma_adi").alias("firma_adi"),
        evaluate_once(parse_price("gercek_kaynak_fiyat")).alias("price"),
    )
    return rows.filter("ilac_adi IS NOT NULL AND price > 0")


def build_price_series(price_rows: DataFrame) -> DataFrame:
    """Return one ``price`` per drug and edition, taken from the drug's first priced row."""
    rows = filter_priced_rows(price_rows).drop("firma_adi")
    return first_row_per_group(rows, [*DRUG_KEY, "published_at"], ["row_idx"])


def find_price_changes(price_rows: DataFrame) -> DataFrame:
    """Find prices that differ from the drug's previous one, skipping editions without the drug."""
    with_previous = scan_in_order(
        build_price_series(price_rows),
        keys=DRUG_KEY,
        order=["published_at"],
        previous={"before": struct("published_at", "price")},
    )
    return with_previous.filter("price != before.price").selectExpr(
        *DRUG_KEY,
        "published_at",
        "before.published_at AS previous_at",
        "before.price AS old_price",
        "price AS new_price",
        "double(price) / double(before.price) AS ratio",
    )


def find_outliers(price_rows: DataFrame, min_factor: int = 5) -> DataFrame:
    """Find prices that are at least ``min_factor`` times the drug's previous and next prices.

    ``usual_price`` is the higher of the two adjacent prices. An outlier is ``confirmed`` if both
    exist; in a first or last edition it may be a real price change. Placeholder names such as "-"
    refer to a different drug each time and are excluded.

    The usual cause is a missing decimal separator, which produces a whole-number price. For such a
    price, ``suggested_price`` restores the separator if the result is close to an adjacent price.
    Otherwise it is null.
    """
    has_valid_name = (fold("ilac_adi") != "") & ~col("ilac_adi").isin(*NULL_TOKENS)
    price = col("price")
    baseline = col("usual_price")
    series = scan_in_order(
        build_price_series(price_rows).filter(has_valid_name),
        keys=DRUG_KEY,
        order=["published_at"],
        previous={"before": price},
        following={"after": price},
    )
    scale_factor = F.pow(10, F.round(log10(price / baseline))).cast("decimal(20,0)")
    corrected_price = (price / scale_factor).cast(PRICE_TYPE)
    is_near_previous, is_near_next = (
        F.abs(corrected_price - adjacent_price) * 100 <= adjacent_price * NEAR_PERCENT
        for adjacent_price in (col("before"), col("after"))
    )
    is_missing_separator = (price == floor(price)) & (is_near_previous | is_near_next)
    return (
        series.withColumn("usual_price", greatest("before", "after"))
        .filter(price >= baseline * min_factor)
        .withColumn("suggested_price", when(is_missing_separator, corrected_price))
        .withColumn("confirmed", expr("before IS NOT NULL AND after IS NOT NULL"))
        .select(
            *DRUG_KEY,
            "published_at",
            "row_idx",
            price,
            baseline,
            "suggested_price",
            "confirmed",
        )
    )


def get_latest_prices(priced_rows: DataFrame) -> DataFrame:
    """Return each drug's first row in its latest edition, given ``filter_priced_rows`` output."""
    return last_row_per_group(priced_rows, DRUG_KEY, ["published_at", -col("row_idx")])


def estimate_monthly_quantiles(price_rows: DataFrame) -> DataFrame:
    """Count positive prices and estimate their ``QUANTILES`` for each publication month.

    The sketch stores integer cents, so every estimate is exactly one of the month's prices.
    """
    prices = parse_prices(price_rows).filter("price > 0")
    cents = (col("price") * 100).cast("bigint")
    month = trunc(col("published_at").cast("date"), "month")
    salted_prices = prices.withColumns({"month_start": month, "lane": merge_salt()})
    monthly_sketches = (
        salted_prices.groupBy("month_start", "lane")
        .agg(kll_sketch_agg_bigint(cents, QUANTILE_SKETCH_SIZE).alias("sketch"))
        .groupBy("month_start")
        .agg(kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"))
    )
    estimates = {
        name: kll_sketch_get_quantile_bigint("sketch", lit(rank)).cast("decimal(20,0)")
        / 100
        for name, rank in QUANTILES.items()
    }
    return monthly_sketches.select(
        "month_start",
        kll_sketch_get_n_bigint("sketch").alias("n_prices"),
        *[
            estimate.cast(PRICE_TYPE).alias(name)
            for name, estimate in estimates.items()
        ],
    )
