"""Retention rules for stored workbook files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from rxlists.operators.common.joins import salted_join


def classify_workbooks(workbooks: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return each workbook's ``file_id``, ``source_id`` and retention status (``standing``).

    A workbook is ``current`` if any snapshot references it, and ``superseded`` if it is older, by
    ``modified_at`` and then ID, than its source's current stored workbook. Otherwise it is
    ``kept``. File content is not read.
    """
    sort_key = struct("modified_at", "file_id").alias("age")
    files = workbooks.select("file_id", "source_id", sort_key)
    snapshot_files = salted_join(
        snapshots, files.drop("source_id"), ["file_id"], spread_by=["source_id"]
    )
    cutoffs = snapshot_files.selectExpr("source_id", "age AS current_age")
    current_files = snapshots.selectExpr("file_id", "true AS is_current").distinct()
    retention_status = (
        when(col("is_current"), "current")
        .when(col("age") < col("current_age"), "superseded")
        .otherwise("kept")
    )
    with_cutoffs = salted_join(
        files, cutoffs, ["source_id"], spread_by=["file_id"], how="left"
    )
    flagged = with_cutoffs.join(current_files, "file_id", "left")
    return flagged.select("file_id", "source_id", retention_status.alias("standing"))
