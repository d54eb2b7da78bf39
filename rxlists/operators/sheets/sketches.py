"""Approximate statistics over archived cells. Shuffles only bounded-size sketches, never values."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
)

from rxlists.functions.binding import evaluate_once
from rxlists.functions.cells import filled_text
from rxlists.functions.text import strip
from rxlists.operators.common.aggregates import merge_salt

# 2^13 HyperLogLog buckets have a standard error of about 1.2%.
HLL_SIZE_LOG2 = 13

# A frequent-items sketch with M counters has an error bound of 3.5 N / M: here N / 4500 or less.
FREQUENCY_THRESHOLD_DIVISOR = 1000
MAX_TRACKED_ITEMS = 16 * FREQUENCY_THRESHOLD_DIVISOR


def estimate_distinct_values(sheet_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Estimate the distinct count of stripped cell values per source, per list type and overall."""
    cells = sheet_rows.select("source_id", explode("cells").alias("cell"))
    values = cells.withColumn(
        "value", evaluate_once(strip(filled_text(col("cell"))))
    ).filter("value != ''")
    source_sketches = _group_by_salted_source(values).agg(
        hll_sketch_agg("value", HLL_SIZE_LOG2).alias("sketch")
    )
    scopes_expr = "stack(3, 'source', string(source_id), 'list', raw_name, 'all', '')"
    return (
        source_sketches.join(catalog, "source_id")
        .selectExpr("lane", "sketch", f"{scopes_expr} AS (scope, group_name)")
        .groupBy("scope", "group_name", "lane")
        .agg(hll_union_agg("sketch").alias("sketch"))
        .groupBy("scope", "group_name")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_distinct"))
    )


def find_frequent_values(sheet_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find values that account for at least 0.1% of the text cells of a list type.

    There are no false negatives, since the sketch estimate is an upper bound. ``n_cells`` is exact.
    """
    values = (
        sheet_rows.select("source_id", inline("cells"))
        .filter("kind = 'text'")
        .select("source_id", evaluate_once(strip("text")).alias("value"))
        .filter("value != ''")
    )
    source_sketches = _group_by_salted_source(values).agg(
        expr(f"approx_top_k_accumulate(value, {MAX_TRACKED_ITEMS}) AS sketch"),
        count("*").alias("n_cells"),
    )
    merge_aggs = [
        expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_ITEMS}) AS sketch"),
        F.sum("n_cells").alias("n_cells"),
    ]
    partial_sketches = (
        source_sketches.join(catalog, "source_id")
        .groupBy("raw_name", "lane")
        .agg(*merge_aggs)
    )
    sketches = partial_sketches.groupBy("raw_name").agg(*merge_aggs)
    top_k = inline(
        expr(f"approx_top_k_estimate(sketch, {2 * FREQUENCY_THRESHOLD_DIVISOR})")
    )
    return sketches.select(
        "raw_name", top_k.alias("value", "approx_count"), "n_cells"
    ).filter(col("approx_count") * FREQUENCY_THRESHOLD_DIVISOR >= col("n_cells"))


def _group_by_salted_source(values: DataFrame) -> GroupedData:
    """Group by source and salt, so that the catalog is joined to sketches rather than to cells."""
    return values.withColumn("lane", merge_salt()).groupBy("source_id", "lane")
