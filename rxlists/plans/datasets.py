"""Jobs that convert XLSX workbooks into cleaned JSON Lines datasets."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from rxlists.operators.common.ordered import scan_in_order
from rxlists.operators.sheets import current
from rxlists.operators.sheets.cleaning import GridCleaner, build_value_columns
from rxlists.operators.sheets.grid import build_workbook_grid
from rxlists.plans.refresh import run_refresh
from rxlists.sources.jsonl import (
    read_jsonl,
    replace_jsonl_files,
    write_jsonl,
    write_ordered_jsonl,
)
from rxlists.sources.scratch import materialize, new_scratch_path, stage_as_parquet
from rxlists.sources.tables import (
    read_specs,
    read_table,
    read_tables,
    ensure_min_partitions,
    write_table,
)
from rxlists.sources.task_folder import StorageOptions, TaskFolder, open_folder
from rxlists.sources.workbook_folder import read_workbook_folder
from rxlists.sources.workbooks import scan_cells
from rxlists.specs import DatasetSpec, find_spec
from rxlists.standard_lists import STANDARD_SPECS
from rxlists.state import open_state

log = logging.getLogger(__name__)

_SHEET_ORDER = ["file_id", "row_idx"]


def xlsx_sheet_scan(
    spark: SparkSession, data_dir: str, sheets: Sequence[str] | None = None
) -> DataFrame:
    """Parse all stored workbooks into typed cells, tolerating corrupt files."""
    return scan_cells(
        ensure_min_partitions(read_table(spark, data_dir, "workbooks")), sheets=sheets
    )


def scan_folder(
    spark: SparkSession,
    data_dir: str,
    sheets: Sequence[str] | None = None,
    storage_options: StorageOptions | None = None,
) -> DataFrame:
    """Recursively parse all workbooks in a folder into typed cells, tolerating corrupt files."""
    workbooks = read_workbook_folder(spark, data_dir, storage_options=storage_options)
    return scan_cells(workbooks, key="path", sheets=sheets)


def build_dataset(
    spark: SparkSession,
    data_dir: str,
    dataset: str,
    out_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Clean each stored workbook for a dataset independently, and return the rows.

    Overwrites the JSON Lines folder ``<out_dir>/datasets/<output_name>``, or with ``single_file``
    the file ``<out_dir>/<output_name>``, in workbook and sheet order. Writes each workbook's status,
    with its row count or rejection reason, to ``<out_dir>/reports/<dataset>``.
    """
    out_dir = out_dir or new_scratch_path(spark)
    folder = open_folder(spark, out_dir, create=True) if single_file else None
    spec = find_spec(read_specs(spark, data_dir), dataset)
    cleaner = _build_workbook_cleaner(spark, data_dir, [spec])
    lines = materialize(cleaner.lines(struct(*build_value_columns(spec)).alias("row")))
    if folder:
        n_rows = _write_single_file(lines, folder, spec)
    else:
        n_rows = write_jsonl(lines, f"{out_dir}/datasets/{spec.output_name}")
    log.info("%s: %d rows written", spec.output_name, n_rows)
    write_table(cleaner.outcomes(lines), f"{out_dir}/reports/{dataset}")
    return lines.select("file_id", "row_idx", "row.*")


def licensed_products(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Build the licensed products dataset from the licensed-product workbooks."""
    return build_dataset(spark, data_dir, "licensed_products", out_dir, single_file)


def drug_prices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Build the drug prices dataset from the price workbooks, with all columns as strings."""
    return build_dataset(spark, data_dir, "drug_prices", out_dir, single_file)


def active_substances(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Build the active substances dataset from the active-substance workbooks."""
    return build_dataset(spark, data_dir, "active_substances", out_dir, single_file)


def eprescription_active(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Build the active products dataset from the e-prescription workbooks' active sheet."""
    return build_dataset(spark, data_dir, "eprescription_active", out_dir, single_file)


def eprescription_passive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Build the passive products dataset from the e-prescription workbooks' passive sheet."""
    return build_dataset(spark, data_dir, "eprescription_passive", out_dir, single_file)


def foreign_substances(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Build the dataset of substances supplied from abroad from its workbooks."""
    return build_dataset(spark, data_dir, "foreign_substances", out_dir, single_file)


def ordered_dataset_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Export all datasets from the workbooks as JSON Lines in workbook and sheet order.

    Overwrites each folder ``<out_dir>/datasets/<output_name>`` with part files that preserve this
    order when sorted by name, or with ``single_file`` each file ``<out_dir>/<output_name>``. Writes
    each workbook's status to ``<out_dir>/reports/export``. Returns the lines read back from the
    output, numbered from 0.
    """
    out_dir = out_dir or new_scratch_path(spark)
    folder = open_folder(spark, out_dir, create=True) if single_file else None
    cleaner = _build_workbook_cleaner(spark, data_dir, read_specs(spark, data_dir))
    lines = stage_as_parquet(cleaner.lines(), "dataset")
    write_table(cleaner.outcomes(lines), f"{out_dir}/reports/export")
    outputs = []
    for spec in cleaner.grid.specs:
        dataset_lines = lines.filter(col("dataset") == spec.dataset)
        if folder:
            path = f"{out_dir}/{spec.output_name}"
            n_rows = _write_single_file(dataset_lines, folder, spec)
        else:
            path = f"{out_dir}/datasets/{spec.output_name}"
            n_rows = write_ordered_jsonl(dataset_lines, path, _SHEET_ORDER)
        log.info("%s: %d rows written", spec.output_name, n_rows)
        metadata_cols = {
            "dataset": lit(spec.dataset),
            "output_name": lit(spec.output_name),
        }
        outputs.append(read_jsonl(spark, path).withColumns(metadata_cols))
    written = reduce(DataFrame.unionByName, outputs)
    numbered = scan_in_order(written, ["dataset"], ["place"], position="nth")
    return numbered.selectExpr("dataset", "nth - 1 AS line_no", "output_name", "line")


def optional_source_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find the current workbook per source and spec, flagging inputs that cleaning would skip."""
    catalog, workbooks = read_tables(spark, data_dir, "source_catalog", "workbooks")
    state = open_state(spark, data_dir, out_dir)
    return current.find_inputs(
        catalog, state.snapshots(), workbooks, read_specs(spark, data_dir)
    )


def run_cleaning(
    spark: SparkSession, data_dir: str, out_dir: str, outputs: TaskFolder
) -> DataFrame:
    """Clean each source's committed snapshot, write to ``outputs``, and return the full report."""
    catalog, workbooks = read_tables(spark, data_dir, "source_catalog", "workbooks")
    specs = read_specs(spark, data_dir)
    state = open_state(spark, data_dir, out_dir)
    inputs = stage_as_parquet(
        current.find_inputs(catalog, state.snapshots(), workbooks, specs)
    )
    cleaned = current.clean_to_lines(
        current.build_input_grid(inputs, ensure_min_partitions(workbooks), specs)
    )
    report = stage_as_parquet(current.report_inputs(inputs, cleaned))
    written = report.filter("status = 'written'")
    n_files = replace_jsonl_files(
        current.build_source_file_lines(written, cleaned), outputs
    )
    log.info("%d outputs written", n_files)
    return write_table(report, f"{out_dir}/reports/clean")


def clean_all(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    storage_options: StorageOptions | None = None,
) -> DataFrame:
    """Clean every source's current workbook using each of its specs, and report the results.

    Overwrites ``<out_dir>/sources/<source_id>/<output_name>`` for every written dataset, even an
    empty one. Skipped and failed inputs keep their previous output. Writes the report, including
    failure reasons, to ``<out_dir>/reports/clean``.
    """
    out_dir = out_dir or new_scratch_path(spark)
    outputs = open_folder(spark, f"{out_dir}/sources", storage_options, create=True)
    report = run_cleaning(spark, data_dir, out_dir, outputs)
    return report.select(
        "source_id", "dataset", "output_name", "status", "success", "n_rows"
    )


def refresh_and_clean(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    storage_options: StorageOptions | None = None,
) -> DataFrame:
    """Run the full pipeline: poll the lists, commit new workbooks, then clean the current ones.

    Cleaning reads the committed snapshots of all sources, changed or not, so no update is lost
    if the job restarts between the refresh and cleaning steps.
    """
    out_dir = out_dir or new_scratch_path(spark)
    outputs = open_folder(spark, f"{out_dir}/sources", storage_options, create=True)
    polls, _ = run_refresh(spark, data_dir, out_dir)
    polls = polls.selectExpr(
        "source_id", "status AS refresh_status", "success AS refreshed"
    )
    cleaning_report = run_cleaning(spark, data_dir, out_dir, outputs)
    return cleaning_report.join(polls, "source_id").selectExpr(
        "source_id",
        "dataset",
        "refresh_status",
        "file_id",
        "status AS clean_status",
        "n_rows",
        "refreshed AND success AS success",
    )


def clean_folder(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    specs: Sequence[DatasetSpec] = STANDARD_SPECS,
    keep_mixed: bool = False,
    storage_options: StorageOptions | None = None,
) -> DataFrame:
    """Clean a folder of workbooks matched by each spec's ``raw_name``; no input tables are needed.

    Each output is a single file in sheet order, ``<out_dir>/<output_name>``. Subfolders, such as
    one per site, are also cleaned and mirrored under ``out_dir``. Returns a status per folder and
    spec. Missing workbooks are skipped, and only written datasets overwrite their output.
    """
    out_dir = out_dir or new_scratch_path(spark)
    outputs = open_folder(spark, out_dir, storage_options, create=True)
    raw_names = {spec.raw_name for spec in specs}
    workbooks = read_workbook_folder(spark, data_dir, raw_names, storage_options)
    cleaned = current.clean_to_lines(
        build_workbook_grid(workbooks, specs, key="path"), keep_mixed
    )
    report = materialize(current.report_folders(cleaned))
    written = report.filter("status = 'written'")
    replace_jsonl_files(
        current.build_output_file_lines(written, col("folder"), cleaned), outputs
    )
    return report.drop("path")


def _build_workbook_cleaner(
    spark: SparkSession, data_dir: str, specs: Sequence[DatasetSpec]
) -> GridCleaner:
    matches_spec = col("raw_name").isin([spec.raw_name for spec in specs])
    workbooks = read_table(spark, data_dir, "workbooks").filter(matches_spec)
    return GridCleaner(
        build_workbook_grid(ensure_min_partitions(workbooks), specs), store_layouts=True
    )


def _write_single_file(lines: DataFrame, folder: TaskFolder, spec: DatasetSpec) -> int:
    """Write the file in a single task, adding a null line so empty input still overwrites it."""
    keyed_lines = lines.select(struct(*_SHEET_ORDER).alias("row_idx"), "line")
    placeholder_row = lines.sparkSession.sql("SELECT string(null) AS line")
    padded = keyed_lines.unionByName(placeholder_row, allowMissingColumns=True)
    replace_jsonl_files(padded.withColumn("file", lit(spec.output_name)), folder)
    return lines.count()
