"""Backfill and quality checks over ``sheet_rows``, the archive of older editions as cell grids."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rxlists.operators.sheets import (
    column_checks,
    column_roles,
    edition_checks,
    header_checks,
    layouts,
    sketches,
)
from rxlists.operators.sheets.cleaning import GridCleaner
from rxlists.operators.sheets.grid import Grid, build_archive_grid
from rxlists.plans.turnover import ARCHIVE_STORE, ARCHIVED_ROWS
from rxlists.sources.jsonl import read_jsonl, write_jsonl
from rxlists.sources.scratch import materialize, new_scratch_path, stage_as_parquet
from rxlists.sources.store import open_store
from rxlists.sources.tables import read_specs, read_tables, write_table

log = logging.getLogger(__name__)


def read_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> Grid:
    """Load the archived editions of the tracked sources as a grid with the configured specs.

    Includes any editions that ``archive_superseded_workbooks`` has stored in ``out_dir``.
    """
    sheet_rows, catalog = read_tables(spark, data_dir, "sheet_rows", "source_catalog")
    if out_dir and (store := open_store(spark, out_dir, ARCHIVE_STORE)).has(
        ARCHIVED_ROWS
    ):
        sheet_rows = sheet_rows.unionByName(store.read(ARCHIVED_ROWS).drop("file_id"))
    return build_archive_grid(sheet_rows, catalog, read_specs(spark, data_dir))


def clean_dataset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keep_mixed: bool = False,
) -> DataFrame:
    """Backfill the cleaned data for every archived edition using the configured specs.

    Overwrites ``<out_dir>/cleaned`` with one row per value, partitioned by dataset, and writes the
    rejected editions with their reasons to ``<out_dir>/reports/rejected_editions``.
    """
    out_dir = out_dir or new_scratch_path(spark)
    cleaner = GridCleaner(
        read_archive(spark, data_dir, out_dir), keep_mixed, store_layouts=True
    )
    rejected = cleaner.layouts.filter(f"NOT {layouts.ACCEPTED_FILTER}")
    rejected = rejected.select(*cleaner.key, "status", "reason")
    write_table(rejected, f"{out_dir}/reports/rejected_editions")
    cleaned_cells = cleaner.cells().select(
        *cleaner.key, "row_idx", "column_name", "value"
    )
    return write_table(cleaned_cells, f"{out_dir}/cleaned", "dataset")


def jsonl_sink(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keep_mixed: bool = False,
    single_file: bool = False,
) -> DataFrame:
    """Write the cleaned archive as JSON Lines, and return the lines read back from the output.

    Overwrites the folder ``<out_dir>/archive/<output_name>`` for every dataset, even an empty one.
    With ``single_file`` each folder holds one file, in edition and sheet order.
    """
    out_dir = out_dir or new_scratch_path(spark)
    cleaner = GridCleaner(read_archive(spark, data_dir, out_dir), keep_mixed)
    sort_cols = [*cleaner.grid.edition_key, "row_idx"] if single_file else []
    # Stage by dataset so the archive is cleaned once and each output reads only its partition.
    lines = stage_as_parquet(
        cleaner.lines().select("dataset", *sort_cols, "line"), "dataset"
    )
    outputs = []
    for spec in cleaner.grid.specs:
        path = f"{out_dir}/archive/{spec.output_name}"
        n_rows = write_jsonl(
            lines.filter(col("dataset") == spec.dataset), path, sort_cols
        )
        log.info("%s: %d rows written", spec.output_name, n_rows)
        outputs.append(
            read_jsonl(spark, path).select(lit(spec.dataset).alias("dataset"), "line")
        )
    return reduce(DataFrame.unionByName, outputs)


def stray_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the repeated headers, footers, empty rows and duplicates left after cleaning.

    Writes them to ``<out_dir>/quarantine/stray_rows`` and all other rows to ``<out_dir>/data_rows``.
    """
    out_dir = out_dir or new_scratch_path(spark)
    flagged = materialize(
        edition_checks.flag_non_data_rows(_build_cleaner(spark, data_dir))
    )
    write_table(
        flagged.filter("reason IS NULL").drop("reason"),
        f"{out_dir}/data_rows",
        "dataset",
    )
    quarantined = write_table(
        flagged.filter("reason IS NOT NULL"), f"{out_dir}/quarantine/stray_rows"
    )
    return quarantined.drop("record")


def schema_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each archived edition against its spec, reporting why any is rejected."""
    return layouts.list_validation_results(read_archive(spark, data_dir))


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each sheet's header row and map each header to its output column."""
    return layouts.list_headers(read_archive(spark, data_dir))


def select_present_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the mapped columns present in each edition, with their sheet and output positions."""
    return layouts.list_present_columns(read_archive(spark, data_dir))


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every raw header variant that cleaning renames, with its edition count."""
    return layouts.count_renames(read_archive(spark, data_dir))


def header_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every cell below a header row with its header, including unmapped columns."""
    return column_checks.get_cells_with_headers(_build_cleaner(spark, data_dir))


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each mapped column's type from all its values, unless it is pinned to string."""
    return column_checks.list_column_types(_build_cleaner(spark, data_dir))


def pin_string_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the numeric cells and leading zeros preserved by pinning a column to string."""
    return column_checks.count_pinned_cells(_build_cleaner(spark, data_dir))


def dataset_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the editions and rows read, dropped and kept for each dataset."""
    return edition_checks.count_rows(
        _build_cleaner(spark, data_dir, store_layouts=True)
    )


def cell_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per output column, the cells that each cleaning rule nulled or altered."""
    return column_checks.audit_cells(_build_cleaner(spark, data_dir))


def mixed_cell_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates and numbers that cleaning sets to null when a column also contains text."""
    return column_checks.find_mixed_type_losses(_build_cleaner(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile cleaned columns per source: missing and distinct counts, max length and top value."""
    return column_checks.profile_columns(_build_cleaner(spark, data_dir))


def near_miss_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest fuzzy header matches for missing mapped columns."""
    return header_checks.suggest_headers(read_archive(spark, data_dir))


def header_row_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each edition's header row, even if the sheet was renamed or its rows shifted."""
    return header_checks.detect_header_rows(read_archive(spark, data_dir))


def recovered_editions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the editions that were rejected only for a renamed sheet or a shifted header.

    A sheet that matches two datasets equally well is assigned to neither, and is reported in
    ``<out_dir>/reports/ambiguous_sheets``.
    """
    grid = read_archive(spark, data_dir)
    candidates = materialize(header_checks.find_candidate_sheets(grid))
    ambiguous = candidates.filter("is_ambiguous").select(
        *grid.key, "found_sheet", "found_row"
    )
    write_table(
        ambiguous, f"{out_dir or new_scratch_path(spark)}/reports/ambiguous_sheets"
    )
    cleaner = GridCleaner(header_checks.realign_rejected(grid, candidates))
    row_offset = col("row_idx").alias("rows_below_header")
    return cleaner.cells().select(*cleaner.key, row_offset, "column_name", "value")


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: columns added, removed or moved between a list's consecutive editions."""
    return header_checks.find_header_drift(read_archive(spark, data_dir))


def edition_size_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag editions whose row count is far below or above earlier ones, e.g. a truncated list."""
    return edition_checks.check_sizes(
        _build_cleaner(spark, data_dir, store_layouts=True)
    )


def unchanged_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish changed editions from reissues with identical cleaned content."""
    return edition_checks.find_reissues(
        _build_cleaner(spark, data_dir, store_layouts=True)
    )


def column_role_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on cell values to map columns whose headers were renamed."""
    return column_roles.predict_roles(
        _build_cleaner(spark, data_dir, store_layouts=True)
    )


def approx_distinct_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct value counts per source, per list type and for the whole archive."""
    sheet_rows, catalog = read_tables(spark, data_dir, "sheet_rows", "source_catalog")
    return sketches.estimate_distinct_values(sheet_rows, catalog)


def frequent_cell_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent cell values per list type, to identify candidate null tokens."""
    sheet_rows, catalog = read_tables(spark, data_dir, "sheet_rows", "source_catalog")
    return sketches.find_frequent_values(sheet_rows, catalog)


def _build_cleaner(
    spark: SparkSession, data_dir: str, store_layouts: bool = False
) -> GridCleaner:
    return GridCleaner(read_archive(spark, data_dir), store_layouts=store_layouts)
