"""Tests for the physical plan properties that determine how jobs scale."""

import re

import pytest
from pyspark.sql import DataFrame

from rxlists.jobs import JOBS
from rxlists.operators.sheets import layouts
from rxlists.operators.sheets.cleaning import GridCleaner
from rxlists.plans.archive import read_archive
from rxlists.sources.scratch import get_checkpoint_folder, stage_as_parquet
from rxlists.sources.tables import SCHEMAS
from tests.support.tables import append_rows, copy_tables


@pytest.fixture
def steps_of(as_if_large, capsys):
    """Return a helper that extracts descriptions of physical plan nodes matching a name pattern."""

    def find_plan_nodes(df: DataFrame, pattern: str) -> list[str]:
        df.explain("formatted")
        return re.findall(
            rf"^\(\d+\) (?:{pattern}).*?\n\n", capsys.readouterr().out, re.M | re.S
        )

    return find_plan_nodes


@pytest.mark.parametrize(
    "name",
    [
        "schema_gate",
        "infer_column_types",
        "header_row_detection",
        "approx_distinct_cells",
        "frequent_cell_values",
    ],
)
def test_archive_summaries_do_not_shuffle_cells(spark, odd_dir, steps_of, name):
    shuffles = steps_of(JOBS[name](spark, odd_dir), "Exchange")

    assert shuffles and not any(re.search(r"\bcells?#", node) for node in shuffles)


def test_archive_cleaning_shuffles_cells_once(spark, odd_dir, steps_of, monkeypatch):
    layout_dfs = []
    monkeypatch.setattr(
        layouts, "materialize", lambda df: layout_dfs.append(df) or stage_as_parquet(df)
    )

    cells_df = GridCleaner(read_archive(spark, odd_dir)).cells()

    # A deduplication aggregate renames the cells column to "first" in the plan.
    shuffles = [
        node
        for node in steps_of(cells_df, "Exchange")
        if re.search(r"(cells|first)#", node)
    ]
    assert len(shuffles) == 1
    scans = [node for df in (*layout_dfs, cells_df) for node in steps_of(df, "Scan")]
    assert sum("sheet_rows.parquet" in node for node in scans) == 3


def test_html_is_not_shuffled_with_enough_input_files(
    spark, odd_dir, tmp_path, steps_of
):
    copy_tables(odd_dir, tmp_path, *["page_captures"] * 4)

    (shuffle,) = steps_of(JOBS["first_link"](spark, str(tmp_path)), "Exchange")

    assert "html#" not in shuffle


def test_snapshot_audit_prunes_workbook_content_column(spark, odd_dir, steps_of):
    scans = steps_of(JOBS["snapshot_audit"](spark, odd_dir), "Scan")

    assert scans and not any("content" in node for node in scans)


@pytest.mark.parametrize(
    "name", ["workbook_links", "column_profile", "foreign_substance_coverage"]
)
def test_parsing_jobs_avoid_python_udfs_and_non_equi_joins(
    spark, odd_dir, steps_of, name
):
    slow_node_pattern = r"\w*(?:Python|Arrow|Pandas|Cartesian|NestedLoop)"

    assert not steps_of(JOBS[name](spark, odd_dir), slow_node_pattern)


@pytest.mark.parametrize(
    "name",
    [
        "refresh_and_clean",
        "incremental_refresh",
        "jsonl_sink",
        "product_master_upsert",
        "company_name_clusters",
        "ordered_dataset_export",
        "refresh_change_feed",
        "archive_superseded_workbooks",
    ],
)
def test_multi_action_jobs_accept_empty_tables(spark, odd_dir, tmp_path, name):
    copy_tables(odd_dir, tmp_path, "dataset_specs")
    for table in SCHEMAS:
        append_rows(tmp_path, table, [])

    assert JOBS[name](spark, str(tmp_path)).isEmpty()


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(spark)
