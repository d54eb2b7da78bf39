"""DuckDB reference queries for testing the file audit jobs."""

from rxlists.plans.shared_sql import strip

DUPLICATE_WORKBOOKS = """
SELECT file_id, sha256(content) AS sha256, octet_length(content) AS n_bytes,
       count(*) OVER copies AS n_copies,
       first(file_id) OVER (copies ORDER BY modified_at, file_id) AS original_file_id
FROM workbooks WINDOW copies AS (PARTITION BY content)"""

SNAPSHOT_AUDIT = f"""
SELECT source_id, coalesce({strip("l.version")}, '') AS ledger_version,
       s.version AS snapshot_version,
       coalesce(file_id IN (SELECT file_id FROM workbooks), false) AS has_file,
       CASE WHEN site_id IS NULL THEN 'retired'
            WHEN NOT EXISTS (SELECT 1 FROM workbooks w WHERE w.file_id = s.file_id)
            THEN if(ledger_version = '', 'never_fetched', 'lost')
            WHEN ledger_version <> snapshot_version THEN 'out_of_step' ELSE 'ok' END AS finding
FROM source_catalog FULL JOIN version_ledger l USING (source_id)
                    FULL JOIN raw_snapshots s USING (source_id)"""
