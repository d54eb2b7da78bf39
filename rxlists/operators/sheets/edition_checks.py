"""Data quality checks on the cleaned rows of archived editions and across consecutive editions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    median,
    sequence,
    sha2,
    size,
    to_json,
    unhex,
    upper,
    when,
    zeroifnull,
    zip_with,
)

from rxlists.operators.common.aggregates import multiset_fingerprint
from rxlists.operators.common.joins import salted_join
from rxlists.operators.common.ordered import scan_in_order
from rxlists.operators.sheets.cleaning import GridCleaner, build_value_map
from rxlists.operators.sheets.layouts import ACCEPTED_FILTER
from rxlists.sources.scratch import materialize

SERIES_KEY = ["source_id", "dataset"]


def count_rows(cleaner: GridCleaner) -> DataFrame:
    """Count total and accepted editions, and non-blank rows read, kept and dropped, per spec."""
    metrics = (
        cleaner.grid.spec_table.select("dataset")
        .unionByName(
            cleaner.layouts.select("dataset", "status"), allowMissingColumns=True
        )
        .unionByName(cleaner.row_counts(), allowMissingColumns=True)
    )
    counts = metrics.groupBy("dataset").agg(
        count("status").alias("n_editions"),
        count_if(expr(ACCEPTED_FILTER)).alias("n_accepted"),
        zeroifnull(F.sum("rows_read")).alias("rows_read"),
        zeroifnull(F.sum("n_rows")).alias("rows_kept"),
    )
    return counts.withColumn("rows_dropped", col("rows_read") - col("rows_kept"))


def flag_non_data_rows(cleaner: GridCleaner) -> DataFrame:
    """Return each cleaned row as a ``record`` map, with a ``reason`` if it is not a data row.

    Reasons, in order of precedence: ``empty``, ``repeated_header``, ``footer`` (a single value
    below the last multi-value row) and ``duplicate`` (of an earlier row). Data rows get null.
    """
    key = cleaner.key
    differs_from_header = zip_with(
        "values",
        "columns.header",
        lambda value, header: (value != "") & (upper(value) != header),
    )
    rows = materialize(
        cleaner.records().select(
            *key,
            "row_idx",
            build_value_map().alias("record"),
            size(F.filter("values", lambda value: value != "")).alias("n_filled"),
            (~array_contains(array_compact(differs_from_header), True)).alias(
                "is_header"
            ),
        )
    )
    last_data_rows = (
        rows.filter("n_filled > 1")
        .groupBy(*key)
        .agg(F.max("row_idx").alias("last_data_row"))
    )
    # Join first occurrences on row index rather than content, so duplicates don't create a hot key.
    first_occurrences = (
        rows.groupBy(*key, unhex(sha2(to_json("record"), 256)))
        .agg(F.min("row_idx").alias("row_idx"))
        .select(*key, "row_idx", lit(True).alias("is_original"))
    )
    reason = (
        when(col("n_filled") == 0, "empty")
        .when(col("is_header"), "repeated_header")
        .when(expr("n_filled = 1 AND row_idx > last_data_row"), "footer")
        .when(col("is_original").isNull(), "duplicate")
    )
    return (
        salted_join(rows, last_data_rows, key, spread_by=["row_idx"], how="left")
        .join(first_occurrences, [*key, "row_idx"], "left")
        .select(*key, "row_idx", reason.alias("reason"), "record")
    )


def check_sizes(
    cleaner: GridCleaner, lookback: int = 3, factor: float = 2.0
) -> DataFrame:
    """Compare each accepted edition's row count with the median of the previous ``lookback``.

    The ``verdict`` is ``first`` (no baseline), ``shrunk`` or ``grown`` (by more than ``factor``),
    or ``normal``.
    """
    row_counts = cleaner.row_counts().drop("rows_read")
    numbered = scan_in_order(row_counts, SERIES_KEY, ["fetched_at"], position="seq")
    # Fan out each row count to its own edition and the next ``lookback`` editions.
    exploded = numbered.withColumn("ahead", explode(sequence(lit(0), lit(lookback))))
    is_current = col("ahead") == 0
    n_rows = col("n_rows")
    baseline = col("baseline")
    editions = exploded.groupBy(*SERIES_KEY, col("seq") + col("ahead")).agg(
        F.max(when(is_current, col("fetched_at"))).alias("fetched_at"),
        F.max(when(is_current, n_rows)).alias("n_rows"),
        median(when(~is_current, n_rows)).alias("baseline"),
    )
    verdict = (
        when(baseline.isNull(), "first")
        .when(n_rows * factor < baseline, "shrunk")
        .when(n_rows > baseline * factor, "grown")
        .otherwise("normal")
    )
    return editions.filter(n_rows.isNotNull()).select(
        *cleaner.key, n_rows, baseline, verdict.alias("verdict")
    )


def find_reissues(cleaner: GridCleaner) -> DataFrame:
    """Return whether each accepted edition ``changed`` and when its content was first fetched.

    Content is compared as a multiset of cleaned rows, so row and column order are ignored.
    """
    fingerprints = (
        cleaner.records()
        .select(*cleaner.key, to_json(build_value_map()).alias("record"))
        .groupBy(*cleaner.key)
        .agg(multiset_fingerprint(col("record")).alias("content"))
    )
    accepted = cleaner.layouts.filter(ACCEPTED_FILTER).select(*cleaner.key)
    editions = materialize(
        accepted.join(fingerprints, cleaner.key, "left").fillna("", "content")
    )
    first_fetches = editions.groupBy(*SERIES_KEY, "content").agg(
        F.min("fetched_at").alias("first_fetched_at")
    )
    with_first_fetch = salted_join(
        editions, first_fetches, [*SERIES_KEY, "content"], spread_by=["fetched_at"]
    )
    with_previous = scan_in_order(
        with_first_fetch,
        SERIES_KEY,
        ["fetched_at"],
        previous={"before": col("content")},
    )
    changed = ~col("content").eqNullSafe(col("before"))
    return with_previous.select(
        *cleaner.key, changed.alias("changed"), "first_fetched_at"
    )
