"""Audits of downloaded files and stored state. Workbooks are hashed before any shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    min_by,
    sha2,
    struct,
    unhex,
    when,
)

from rxlists.operators.common.joins import salted_join
from rxlists.operators.common.ordered import scan_in_order
from rxlists.sources.scratch import materialize


def check_downloads(
    downloads: DataFrame, links: DataFrame, workbooks: DataFrame
) -> DataFrame:
    """Validate each download against its poll's expected link and the stored file.

    The ``verdict`` is, in order of precedence: ``orphan`` (no matching capture), ``unexpected``
    (the capture had no usable link), ``wrong_name``, ``file_missing``, ``empty`` or ``ok``.
    """
    expected = links.select(
        "capture_id", "link_status", col("version").alias("expected_name")
    )
    file_sizes = workbooks.select(
        "file_id", length("content").cast("bigint").alias("n_bytes")
    )
    verdict = (
        when(col("link_status").isNull(), "orphan")
        .when(col("expected_name").isNull(), "unexpected")
        .when(col("file_name") != col("expected_name"), "wrong_name")
        .when(col("n_bytes").isNull(), "file_missing")
        .when(col("n_bytes") == 0, "empty")
        .otherwise("ok")
    )
    joined = _join_polls_and_files(downloads, expected, file_sizes, "left")
    return joined.select(
        "download_id", "expected_name", verdict.alias("verdict"), "n_bytes"
    )


def find_missed_updates(
    downloads: DataFrame, links: DataFrame, workbooks: DataFrame
) -> DataFrame:
    """Find downloads with the same name as the source's previous download but different content."""
    digests = workbooks.select("file_id", unhex(sha2("content", 256)).alias("digest"))
    order = ["observed_at", "capture_id", "download_id"]
    compare_cols = ["version", "digest", "file_id", "link_url"]
    joined = _join_polls_and_files(downloads, links, digests, "inner").filter(
        "file_name = version"
    )
    with_previous = scan_in_order(
        joined.select("source_id", *order, *compare_cols),
        keys=["source_id"],
        order=order,
        previous={"before": struct(*compare_cols)},
    )
    return with_previous.filter(
        "version = before.version AND digest != before.digest"
    ).selectExpr(
        "download_id",
        "source_id",
        "version",
        "file_id",
        "before.file_id AS previous_file_id",
        "link_url != before.link_url AS link_changed",
    )


def group_duplicate_workbooks(workbooks: DataFrame) -> DataFrame:
    """Hash each workbook and map it to the earliest file with identical content."""
    files = materialize(
        workbooks.select(
            "file_id",
            "modified_at",
            sha2("content", 256).alias("sha256"),
            length("content").cast("bigint").alias("n_bytes"),
        )
    )
    hash_groups = files.groupBy("sha256").agg(
        count("*").alias("n_copies"),
        min_by("file_id", struct("modified_at", "file_id")).alias("original_file_id"),
    )
    return salted_join(files, hash_groups, ["sha256"], spread_by=["file_id"]).select(
        "file_id", "sha256", "n_bytes", "n_copies", "original_file_id"
    )


def audit_snapshots(
    catalog: DataFrame, ledger: DataFrame, snapshots: DataFrame, workbooks: DataFrame
) -> DataFrame:
    """Reconcile the catalog, ledger and snapshots, with a ``finding`` per source in any of them.

    In order of precedence: ``retired`` (no longer tracked), ``never_fetched``, ``lost``,
    ``out_of_step`` (ledger and snapshot disagree), ``ok``. A lost list has a recorded version but
    no file: cleaning skips it, and polling won't fetch it again until its link changes.
    """
    stored_files = workbooks.select("file_id", lit(True).alias("has_file"))
    snapshot_files = salted_join(
        snapshots, stored_files, ["file_id"], spread_by=["source_id"], how="left"
    )
    sources = (
        catalog.select("source_id", lit(True).alias("tracked"))
        .join(
            ledger.withColumnRenamed("version", "ledger_version"), "source_id", "full"
        )
        .join(
            snapshot_files.withColumnRenamed("version", "snapshot_version"),
            "source_id",
            "full",
        )
        .fillna({"tracked": False, "has_file": False, "ledger_version": ""})
    )
    finding = (
        when(~col("tracked"), "retired")
        .when(~col("has_file") & (col("ledger_version") == ""), "never_fetched")
        .when(~col("has_file"), "lost")
        .when(col("ledger_version") != col("snapshot_version"), "out_of_step")
        .otherwise("ok")
    )
    return sources.select(
        "source_id",
        "ledger_version",
        "snapshot_version",
        "has_file",
        finding.alias("finding"),
    )


def _join_polls_and_files(
    downloads: DataFrame, polls: DataFrame, files: DataFrame, how: str
) -> DataFrame:
    """Join deduplicated downloads to their files and polls.

    The joins are salted because many downloads may share a file or a capture, or have no capture.
    """
    with_files = salted_join(
        downloads.distinct(), files, ["file_id"], ["download_id"], how
    )
    return salted_join(
        materialize(with_files), polls, ["capture_id"], ["download_id"], how
    )
