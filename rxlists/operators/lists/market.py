"""Market statistics for licensed products, based on each site's latest licence edition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    min_by,
    posexplode,
    size,
    struct,
    substring,
    when,
)

from rxlists.functions.codes import ATC_LEVEL_LENGTHS, is_atc_code
from rxlists.functions.substances import split_substances
from rxlists.functions.text import ascii_upper, fold_or_null
from rxlists.operators.lists.editions import filter_latest_edition, deduplicate_products


def count_by_drug_class(licence_rows: DataFrame) -> DataFrame:
    """Count products, sites and licence holders per code prefix at each of the five ATC levels.

    Products without a full ATC code are excluded.
    """
    classified = _get_current_products(licence_rows, "atc_kodu").filter(
        is_atc_code(col("atc_kodu"))
    )
    counts = classified.groupBy(
        ascii_upper("atc_kodu").alias("code"), "site_id", "holder"
    ).count()
    prefixes = array(*[substring("code", 1, length) for length in ATC_LEVEL_LENGTHS])
    levels = counts.select("*", posexplode(prefixes).alias("depth", "atc_prefix"))
    return levels.groupBy((col("depth") + 1).alias("atc_level"), "atc_prefix").agg(
        F.sum("count").alias("n_products"),
        count_distinct("site_id").alias("n_sites"),
        count_distinct("holder").alias("n_holders"),
    )


def rank_suppliers(licence_rows: DataFrame) -> DataFrame:
    """Count products and holders per site and active substance, with the top holder's share."""
    products = _get_current_products(licence_rows, "etkin_madde").select(
        "site_id", "holder", split_substances("etkin_madde").alias("substances")
    )
    holder_counts = (
        products.withColumn("substance", explode("substances"))
        .groupBy("site_id", "substance", "holder")
        .agg(
            count("*").alias("held"), count_if(size("substances") > 1).alias("combined")
        )
    )
    n_products = col("held")
    has_holder = col("holder").isNotNull()
    return holder_counts.groupBy("site_id", "substance").agg(
        F.sum(n_products).alias("n_products"),
        F.sum("combined").alias("n_combinations"),
        count("holder").alias("n_holders"),
        min_by("holder", when(has_holder, struct(-n_products, "holder"))).alias(
            "top_holder"
        ),
        (F.max(when(has_holder, n_products).otherwise(0)) / F.sum(n_products)).alias(
            "top_share"
        ),
    )


def _get_current_products(licence_rows: DataFrame, extra_col: str) -> DataFrame:
    products = deduplicate_products(
        filter_latest_edition(licence_rows), extra_col, "ruhsat_sahibi_firma"
    )
    return products.withColumn("holder", fold_or_null("ruhsat_sahibi_firma"))
