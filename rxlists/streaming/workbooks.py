"""Clean workbooks incrementally as they arrive."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rxlists.operators.common.joins import broadcast_if_small
from rxlists.operators.common.ordered import last_row_per_group
from rxlists.operators.sheets.current import clean_to_lines, build_source_file_lines
from rxlists.operators.sheets.grid import build_workbook_grid
from rxlists.sources.jsonl import replace_jsonl_files
from rxlists.sources.scratch import materialize, new_scratch_path
from rxlists.sources.store import Store, StoredTable
from rxlists.sources.tables import read_specs, ensure_min_partitions, stream_table
from rxlists.sources.task_folder import StorageOptions, TaskFolder, open_folder
from rxlists.specs import DatasetSpec
from rxlists.streaming.folding import Pace, run_micro_batches

WORKBOOK_OUTCOMES = StoredTable(
    "workbook_outcomes",
    "file_id bigint, dataset string, source_id bigint, status string, n_rows bigint, reason string",
    split_by="file_id div 1000000",
)
CURRENT_WORKBOOKS = StoredTable(
    "current_workbooks",
    "source_id bigint, dataset string, file_id bigint, modified_at timestamp_ntz",
    split_by="source_id div 1000000",
    key=("source_id", "dataset"),
)


def stream_clean_workbooks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = Pace(),
    storage_options: StorageOptions | None = None,
) -> DataFrame:
    """Clean incoming workbooks and publish the latest valid edition for each source.

    Outputs are written to ``<out_dir>/sources/<source_id>/<output_name>``. Neither a late older
    workbook nor an invalid newer one overwrites them. Returns the outcome of every workbook
    processed so far; the stored outcomes also include the rejection reason.
    """
    out_dir = out_dir or new_scratch_path(spark)
    outputs = open_folder(spark, f"{out_dir}/sources", storage_options, create=True)
    specs = read_specs(spark, data_dir)
    workbooks = stream_table(spark, data_dir, "workbooks", pace.files_per_batch)
    workbooks = workbooks.filter(
        col("raw_name").isin([spec.raw_name for spec in specs])
    )
    batch_handler = partial(clean_landed, specs=specs, outputs=outputs)
    store = run_micro_batches("workbooks", workbooks, batch_handler, out_dir, pace)

    current = store.read(CURRENT_WORKBOOKS).selectExpr(
        "file_id", "dataset", "true AS is_current"
    )
    outcomes = store.read(WORKBOOK_OUTCOMES).drop("reason")
    return outcomes.join(current, ["file_id", "dataset"], "left").fillna(
        False, "is_current"
    )


def clean_landed(
    workbooks: DataFrame,
    store: Store,
    specs: Sequence[DatasetSpec],
    outputs: TaskFolder,
) -> None:
    """Clean unprocessed workbooks and publish those that become current.

    Output files are replaced before the commit, so a retry after a failure simply rewrites them.
    """
    batch_files = materialize(workbooks.select("file_id", "source_id", "modified_at"))
    stored_outcomes = store.read(WORKBOOK_OUTCOMES, near=batch_files.select("file_id"))
    workbooks = ensure_min_partitions(workbooks)
    if store.has(WORKBOOK_OUTCOMES):
        processed_ids, _ = broadcast_if_small(
            batch_files.select("file_id").join(stored_outcomes, "file_id", "left_semi")
        )
        workbooks = workbooks.join(processed_ids, "file_id", "left_anti")

    cleaned = clean_to_lines(build_workbook_grid(workbooks, specs))
    outcomes = materialize(cleaned.outcomes.join(batch_files, "file_id"))
    valid_workbooks = outcomes.filter("status = 'written'").select(
        CURRENT_WORKBOOKS.columns
    )
    candidates = store.read(
        CURRENT_WORKBOOKS, near=batch_files.select("source_id")
    ).unionByName(valid_workbooks)
    current = materialize(
        last_row_per_group(
            candidates, ["source_id", "dataset"], ["modified_at", "file_id"]
        )
    )
    promoted = current.join(valid_workbooks, ["file_id", "dataset"], "left_semi")
    targets = promoted.join(cleaned.grid.spec_table, "dataset")
    replace_jsonl_files(build_source_file_lines(targets, cleaned), outputs)
    store.commit({CURRENT_WORKBOOKS: current, WORKBOOK_OUTCOMES: outcomes})
