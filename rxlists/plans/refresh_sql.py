"""DuckDB reference queries for testing the catalog and ledger listing jobs."""

from rxlists.plans.shared_sql import strip

SOURCE_LOCATIONS = """
SELECT source_id, site_id, base_url || page_path AS page_url,
       'ham_veriler/' || raw_name AS raw_path,
       'ham_veriler/last_known_file_' || source_name || '.txt' AS ledger_path
FROM source_catalog"""

VERSION_LEDGER_SCAN = f"""
SELECT source_id, coalesce({strip("version")}, '') AS last_version
FROM source_catalog LEFT JOIN version_ledger USING (source_id)"""
