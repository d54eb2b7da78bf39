"""Check that each job expressible in SQL matches its reference query in columns, types and rows."""

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from rxlists.jobs import JOBS
from rxlists.plans import (
    archive_sql,
    datasets_sql,
    exports_sql,
    files_sql,
    market_sql,
    products_sql,
    refresh_sql,
)
from rxlists.streaming import prices_sql
from tests.support.tables import assert_rows_equal, run_sql

SQL_BY_JOB = {
    "version_ledger_scan": refresh_sql.VERSION_LEDGER_SCAN,
    "source_locations": refresh_sql.SOURCE_LOCATIONS,
    "optional_source_scan": datasets_sql.OPTIONAL_SOURCE_SCAN,
    "stream_latest_prices": prices_sql.STREAM_LATEST_PRICES,
    "duplicate_workbooks": files_sql.DUPLICATE_WORKBOOKS,
    "snapshot_audit": files_sql.SNAPSHOT_AUDIT,
    "clean_dataset": archive_sql.CLEAN_DATASET,
    "jsonl_sink": archive_sql.JSONL_SINK,
    "schema_gate": archive_sql.SCHEMA_GATE,
    "header_promote": archive_sql.HEADER_PROMOTE,
    "normalize_headers": archive_sql.NORMALIZE_HEADERS,
    "select_present_columns": archive_sql.SELECT_PRESENT_COLUMNS,
    "rename_columns": archive_sql.RENAME_COLUMNS,
    "infer_column_types": archive_sql.INFER_COLUMN_TYPES,
    "pin_string_types": archive_sql.PIN_STRING_TYPES,
    "dataset_row_counts": archive_sql.DATASET_ROW_COUNTS,
    "cell_cleaning_audit": archive_sql.CELL_CLEANING_AUDIT,
    "mixed_cell_losses": archive_sql.MIXED_CELL_LOSSES,
    "column_profile": archive_sql.COLUMN_PROFILE,
    "stray_rows": archive_sql.STRAY_ROWS,
    "near_miss_headers": archive_sql.NEAR_MISS_HEADERS,
    "header_row_detection": archive_sql.HEADER_ROW_DETECTION,
    "recovered_editions": archive_sql.RECOVERED_EDITIONS,
    "header_drift": archive_sql.HEADER_DRIFT,
    "edition_size_check": archive_sql.EDITION_SIZE_CHECK,
    "unchanged_editions": archive_sql.UNCHANGED_EDITIONS,
    "clean_named_table": exports_sql.CLEAN_NAMED_TABLE,
    "null_tokens": exports_sql.NULL_TOKENS,
    "drop_empty_rows": exports_sql.DROP_EMPTY_ROWS,
    "strip_text": exports_sql.STRIP_TEXT,
    "json_record": exports_sql.JSON_RECORD,
    "licence_validation": exports_sql.LICENCE_VALIDATION,
    "price_parse": exports_sql.PRICE_PARSE,
    "product_master_upsert": products_sql.PRODUCT_MASTER_UPSERT,
    "product_history": products_sql.PRODUCT_HISTORY,
    "licence_edition_diff": products_sql.LICENCE_EDITION_DIFF,
    "barcode_conflicts": products_sql.BARCODE_CONFLICTS,
    "product_identity_groups": products_sql.PRODUCT_IDENTITY_GROUPS,
    "price_changes": products_sql.PRICE_CHANGES,
    "price_outliers": products_sql.PRICE_OUTLIERS,
    "prescription_status_changes": products_sql.PRESCRIPTION_STATUS_CHANGES,
    "product_catalog": market_sql.PRODUCT_CATALOG,
    "equivalent_products": market_sql.EQUIVALENT_PRODUCTS,
    "list_reconciliation": market_sql.LIST_RECONCILIATION,
    "price_name_matching": market_sql.PRICE_NAME_MATCHING,
    "company_name_clusters": market_sql.COMPANY_NAME_CLUSTERS,
    "licence_transfers": market_sql.LICENCE_TRANSFERS,
    "atc_rollup": market_sql.ATC_ROLLUP,
    "substance_suppliers": market_sql.SUBSTANCE_SUPPLIERS,
}


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, data_dir, name):
    expected = run_sql(data_dir, SQL_BY_JOB[name])
    actual_df = JOBS[name](spark, data_dir)

    assert expected.num_rows > 0
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert actual_df.schema.simpleString() == expected_schema.simpleString()
    assert_rows_equal(actual_df, [tuple(row.values()) for row in expected.to_pylist()])
