"""Detect changes in a source's datasets when a new workbook replaces the old one."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, when

from rxlists.operators.common.joins import salted_join
from rxlists.operators.sheets.current import USERS_PER_SALT, CleaningResult


def pair_workbooks(inputs: DataFrame, cleaned: CleaningResult) -> DataFrame:
    """Pair the new and old workbooks for each source and dataset.

    ``inputs`` is the ``find_inputs`` output for both versions, distinguished by ``is_new``.
    ``file_id``, ``status`` and ``reason`` describe the new workbook. ``old_file_id`` is null unless
    the old workbook can be cleaned.
    """

    def max_where(condition: str, col_name: str) -> Column:
        return F.max(when(expr(condition), col(col_name)))

    outcomes = salted_join(
        inputs, cleaned.outcomes, cleaned.grid.key, ["source_id"], "left"
    )
    reason = when(col("has_file"), col("reason")).otherwise(
        "the workbook is not stored"
    )
    return (
        outcomes.fillna("missing", "status")
        .withColumn("reason", reason)
        .groupBy("source_id", "dataset")
        .agg(
            *[
                max_where("is_new", name).alias(name)
                for name in ("file_id", "status", "reason")
            ],
            max_where("NOT is_new AND status = 'written'", "file_id").alias(
                "old_file_id"
            ),
        )
    )


def find_changed_lines(pairs: DataFrame, cleaned: CleaningResult) -> DataFrame:
    """Find lines whose counts, ``n_old`` and ``n_new``, differ between the paired workbooks.

    A new workbook that can't be cleaned produces no changes, because the previous output is
    retained. If there is no usable old workbook, the change is flagged as a ``full_load``.
    """
    files_to_compare = pairs.filter(
        "status = 'written' AND NOT file_id <=> old_file_id"
    ).selectExpr(
        "source_id",
        "dataset",
        "old_file_id IS NULL AS full_load",
        "stack(2, old_file_id, false, file_id, true) AS (file_id, is_new)",
    )
    lines = salted_join(
        files_to_compare.filter("file_id IS NOT NULL"),
        cleaned.lines.select(*cleaned.grid.key, "line"),
        cleaned.grid.key,
        spread_by=["source_id"],
        rows_per_salt=USERS_PER_SALT,
    )
    counts = lines.groupBy("source_id", "dataset", "line", "full_load").agg(
        count_if(~col("is_new")).alias("n_old"), count_if("is_new").alias("n_new")
    )
    changed_lines = counts.filter("n_old != n_new")
    return changed_lines.select(
        "source_id", "dataset", "line", "n_old", "n_new", "full_load"
    )
