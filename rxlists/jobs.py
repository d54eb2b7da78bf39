"""Registry of jobs by name, used by the CLI and by schedulers."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from rxlists.plans import (
    archive,
    datasets,
    exports,
    files,
    market,
    polls,
    products,
    refresh,
    turnover,
)
from rxlists.streaming.arrivals import stream_arrival_match
from rxlists.streaming.poll_health import stream_poll_health
from rxlists.streaming.prices import stream_latest_prices
from rxlists.streaming.refresh import incremental_refresh
from rxlists.streaming.workbooks import stream_clean_workbooks

Job = Callable[..., DataFrame]

JOBS_BY_TOPIC: dict[str, list[Job]] = {
    "Daily run": [
        datasets.refresh_and_clean,
        refresh.refresh_sources,
        datasets.clean_all,
        datasets.clean_folder,
        refresh.detect_changes,
        refresh.run_status,
        refresh.version_ledger_upsert,
        refresh.raw_snapshot_publish,
        refresh.version_ledger_scan,
        refresh.source_locations,
        refresh.standard_catalog,
        datasets.optional_source_scan,
        turnover.refresh_change_feed,
        turnover.archive_superseded_workbooks,
    ],
    "Datasets from workbooks": [
        datasets.licensed_products,
        datasets.drug_prices,
        datasets.active_substances,
        datasets.eprescription_active,
        datasets.eprescription_passive,
        datasets.foreign_substances,
        datasets.ordered_dataset_export,
        datasets.xlsx_sheet_scan,
        datasets.scan_folder,
    ],
    "Streams": [
        incremental_refresh,
        stream_clean_workbooks,
        stream_poll_health,
        stream_arrival_match,
        stream_latest_prices,
    ],
    "Polls and files": [
        polls.workbook_links,
        polls.resolve_href,
        polls.first_link,
        polls.link_version,
        polls.update_summary,
        polls.version_history,
        polls.source_outages,
        polls.source_freshness,
        files.verify_arrivals,
        files.missed_updates,
        files.duplicate_workbooks,
        files.snapshot_audit,
    ],
    "Archive backfill": [
        archive.clean_dataset,
        archive.jsonl_sink,
        archive.schema_gate,
        archive.header_promote,
        archive.normalize_headers,
        archive.select_present_columns,
        archive.rename_columns,
        archive.infer_column_types,
        archive.pin_string_types,
        archive.dataset_row_counts,
    ],
    "Archive quality": [
        archive.cell_cleaning_audit,
        archive.mixed_cell_losses,
        archive.column_profile,
        archive.stray_rows,
        archive.near_miss_headers,
        archive.header_row_detection,
        archive.recovered_editions,
        archive.header_drift,
        archive.column_role_prediction,
        archive.edition_size_check,
        archive.unchanged_editions,
        archive.approx_distinct_cells,
        archive.frequent_cell_values,
    ],
    "Exported lists": [
        exports.clean_named_table,
        exports.null_tokens,
        exports.drop_empty_rows,
        exports.strip_text,
        exports.json_record,
        exports.jsonl_load,
        exports.licence_validation,
        exports.price_parse,
    ],
    "Product history": [
        products.product_master_upsert,
        products.product_history,
        products.licence_edition_diff,
        products.barcode_conflicts,
        products.product_identity_groups,
        products.near_duplicate_editions,
        products.price_changes,
        products.price_outliers,
        products.prescription_status_changes,
    ],
    "Market": [
        market.product_catalog,
        market.equivalent_products,
        market.list_reconciliation,
        market.price_name_matching,
        market.approx_price_quantiles,
        market.company_name_clusters,
        market.licence_transfers,
        market.atc_rollup,
        market.atc_group_prediction,
        market.substance_suppliers,
        market.foreign_substance_coverage,
        market.substance_name_alignment,
    ],
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs
}
