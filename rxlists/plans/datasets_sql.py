"""DuckDB reference query used to test the current workbook lookup."""

OPTIONAL_SOURCE_SCAN = """
SELECT source_id, dataset, raw_name, output_name, file_id,
       coalesce(file_id IN (SELECT file_id FROM workbooks), false) AS has_file
FROM source_catalog JOIN dataset_specs USING (raw_name) LEFT JOIN raw_snapshots USING (source_id)"""
