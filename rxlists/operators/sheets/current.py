"""Clean each source's workbook. A workbook shared by several sources is cleaned only once."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    explode,
    format_string,
    lit,
    map_from_arrays,
    regexp_extract,
)

from rxlists.operators.common.joins import join_by_id, salted_join
from rxlists.operators.sheets.cleaning import GridCleaner
from rxlists.operators.sheets.grid import Grid, build_workbook_grid
from rxlists.sources.scratch import stage_as_parquet
from rxlists.specs import DatasetSpec, spec_table

# Each source that shares a workbook joins to all of a sheet's lines, so keep salt buckets small.
USERS_PER_SALT = 1000


def find_inputs(
    catalog: DataFrame,
    snapshots: DataFrame,
    workbooks: DataFrame,
    specs: Sequence[DatasetSpec],
) -> DataFrame:
    """Return one row per source and spec, with the current ``file_id`` and whether it is stored."""
    stored = workbooks.select("file_id", lit(True).alias("has_file"))
    files = salted_join(
        snapshots, stored, ["file_id"], spread_by=["source_id"], how="left"
    )
    return (
        catalog.join(files, "source_id", "left")
        .join(spec_table(catalog.sparkSession, specs), "raw_name")
        .select(
            "source_id", "dataset", "raw_name", "output_name", "file_id", "has_file"
        )
        .fillna(False, "has_file")
    )


def build_input_grid(
    inputs: DataFrame, workbooks: DataFrame, specs: Sequence[DatasetSpec]
) -> Grid:
    """Decode the ``find_inputs`` workbooks, taking the list name from the catalog, not the file."""
    inputs_by_file = inputs.filter("has_file").groupBy("file_id")
    raw_names = inputs_by_file.agg(collect_set("raw_name").alias("raw_name"))
    grid = build_workbook_grid(
        join_by_id(workbooks.drop("raw_name"), raw_names, "file_id"), specs
    )
    return replace(grid, lists=grid.lists.withColumn("raw_name", explode("raw_name")))


@dataclass(frozen=True)
class CleaningResult:
    """A cleaned grid with its JSON ``lines`` and per-edition ``outcomes``."""

    grid: Grid
    lines: DataFrame
    outcomes: DataFrame


def clean_to_lines(grid: Grid, keep_mixed: bool = False) -> CleaningResult:
    """Clean a grid once and stage its lines for reuse by the report and the output files."""
    cleaner = GridCleaner(grid, keep_mixed, store_layouts=True)
    lines = stage_as_parquet(cleaner.lines())
    return CleaningResult(grid, lines, cleaner.outcomes(lines))


def report_inputs(inputs: DataFrame, cleaned: CleaningResult) -> DataFrame:
    """Report the cleaning outcome for each row returned by ``find_inputs``."""
    expected = inputs.select("source_id", "dataset", "output_name", "file_id")
    return _mark_missing_as_skipped(
        salted_join(expected, cleaned.outcomes, cleaned.grid.key, ["source_id"], "left")
    )


def report_folders(cleaned: CleaningResult) -> DataFrame:
    """Report the outcome per ``folder`` and spec for workbooks keyed by relative ``path``.

    The root folder ('') is reported even if it is empty, unless the workbooks are in subfolders.
    """
    outcomes = cleaned.outcomes.withColumn(
        "folder", regexp_extract("path", "(?s).*/", 0)
    )
    folders = outcomes.select("folder").distinct()
    if cleaned.grid.lists.isEmpty():
        folders = folders.sparkSession.sql("SELECT '' AS folder")
    outputs = {spec.dataset: spec.output_name for spec in cleaned.grid.specs}
    spec_rows = explode(
        map_from_arrays(lit(list(outputs)), lit(list(outputs.values())))
    )
    expected = folders.select("folder", spec_rows.alias("dataset", "output_name"))
    return _mark_missing_as_skipped(
        expected.join(outcomes, ["folder", "dataset"], "left")
    )


def build_output_file_lines(
    targets: DataFrame, folder: Column, cleaned: CleaningResult
) -> DataFrame:
    """Return the lines to write to ``<folder><output_name>`` per cleaned edition in ``targets``.

    A target without rows gets one null line, so that its file is truncated rather than left stale.
    """
    join_key = cleaned.grid.key
    files = targets.select(*join_key, concat(folder, "output_name").alias("file"))
    return salted_join(files, cleaned.lines, join_key, ["file"], "left", USERS_PER_SALT)


def build_source_file_lines(targets: DataFrame, cleaned: CleaningResult) -> DataFrame:
    """Return ``build_output_file_lines`` with one folder per ``source_id``."""
    return build_output_file_lines(targets, format_string("%d/", "source_id"), cleaned)


def _mark_missing_as_skipped(outcomes: DataFrame) -> DataFrame:
    """Mark inputs without an outcome (no workbook) as skipped, which counts as a success."""
    success = col("status").isin("written", "skipped")
    return outcomes.fillna("skipped", "status").withColumn("success", success)
