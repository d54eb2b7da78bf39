"""Ordered per-group operations that avoid processing a whole group in one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    desc,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from rxlists.sources.scratch import materialize


def first_row_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return each group's first row by ``order``, using partial aggregation before the shuffle."""
    return _select_row_per_group(min_by, rows, keys, order)


def last_row_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return each group's last row by ``order``, using partial aggregation before the shuffle."""
    return _select_row_per_group(max_by, rows, keys, order)


def scan_in_order(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
    position: str | None = None,
) -> DataFrame:
    """Add lag, lead and row number columns within each group.

    ``previous`` and ``following`` map output column names to expressions; each row gets the nearest
    non-null value strictly before or after it. ``position`` names a 1-based row number column.
    ``keys`` must not be null, and ``order`` must be unique within a group.

    A window partitioned only by the keys would sort a skewed group in one task. Instead, rows are
    range-partitioned by key and order, the window runs within each partition, and values carried
    across partitions are computed from one summary row per group and partition.
    """
    previous, following = previous or {}, following or {}
    # Range boundaries are sampled, so materialize to keep partitions stable across both reads.
    partitioned = materialize(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_key = [*keys, "_range"]

    def sort_key_if_not_null(value: Column) -> Column:
        return when(value.isNotNull(), struct(*order))

    summaries = partitioned.groupBy(*range_key).agg(
        count("*").alias("_rows"),
        *[
            max_by(value, sort_key_if_not_null(value)).alias(name)
            for name, value in previous.items()
        ],
        *[
            min_by(value, sort_key_if_not_null(value)).alias(name)
            for name, value in following.items()
        ],
    )
    preceding_window, following_window = _neighbour_windows(keys, ["_range"])
    carryover = summaries.select(
        *range_key,
        count("*").over(Window.partitionBy(*keys)).alias("_n_ranges"),
        F.sum("_rows").over(preceding_window).alias("_offset"),
        *[
            last(name, True).over(preceding_window).alias(f"_{name}")
            for name in previous
        ],
        *[
            last(name, True).over(following_window).alias(f"_{name}")
            for name in following
        ],
    )
    # Only the first and last group of a partition can span other partitions, so this broadcast has
    # at most two rows per shuffle partition.
    boundary_groups = broadcast(carryover.filter("_n_ranges > 1"))

    preceding_window, following_window = _neighbour_windows(range_key, order)
    new_columns = [
        coalesce(last(value, True).over(window), f"_{name}").alias(name)
        for window, expressions in (
            (preceding_window, previous),
            (following_window, following),
        )
        for name, value in expressions.items()
    ]
    if position:
        n_preceding = coalesce("_offset", lit(0)) + count("*").over(preceding_window)
        new_columns.append((n_preceding + 1).alias(position))
    return partitioned.join(boundary_groups, range_key, "left").select(
        *rows.columns, *new_columns
    )


def _neighbour_windows(keys: Sequence[str], order: Sequence[str]) -> list[WindowSpec]:
    """Return windows over the preceding and following rows, excluding the current row.

    The second reverses the sort so both frames grow. Spark recomputes a shrinking frame for every row.
    """
    window = Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    return [window.orderBy(*order), window.orderBy(*map(desc, order))]


def _select_row_per_group(
    agg_func: Callable[[Column, Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    value_struct = struct(*[name for name in rows.columns if name not in keys])
    selected = rows.groupBy(*keys).agg(
        agg_func(value_struct, struct(*order)).alias("_row")
    )
    return selected.select(*keys, "_row.*")
