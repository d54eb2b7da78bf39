"""DuckDB reference queries used to test the archive jobs."""

from rxlists.plans.shared_sql import normalize_text, strip

_EDITION_SPEC_KEY = "source_id, fetched_at, dataset"

_VALIDATION_CTES = f"""
WITH all_cells AS (
    SELECT source_id, fetched_at, sheet, row_idx,
           (generate_subscripts(cells, 1) - 1)::INT AS col_idx, unnest(cells) AS cell
    FROM sheet_rows
), filled AS (
    SELECT DISTINCT * EXCLUDE (cell), cell.kind AS kind, cell.text AS text
    FROM all_cells WHERE cell.kind <> 'blank' AND cell.text <> ''
), mapped AS (
    SELECT dataset, slot, upper(entry.header) AS header, entry.name AS column_name, entry.pinned
    FROM (SELECT dataset, generate_subscripts(column_map, 1) AS slot, unnest(column_map) AS entry
          FROM dataset_specs)
), units AS (
    SELECT {_EDITION_SPEC_KEY}, raw_name, spec.sheet, header_row, null_tokens,
           bool_or(r.sheet = spec.sheet) AS has_sheet
    FROM sheet_rows r JOIN source_catalog USING (source_id) JOIN dataset_specs spec USING (raw_name)
    GROUP BY ALL
), unit_cells AS (
    SELECT {_EDITION_SPEC_KEY}, header_row, row_idx, col_idx, kind, text,
           list_contains(null_tokens, text) AS is_token
    FROM units JOIN filled USING (source_id, fetched_at, sheet)
), header_row AS (
    SELECT {_EDITION_SPEC_KEY}, col_idx, text AS raw_header, upper({strip("text")}) AS header,
           col_idx = min(col_idx) OVER (PARTITION BY {_EDITION_SPEC_KEY}, text) AS is_leftmost
    FROM unit_cells WHERE row_idx = header_row
), headers AS (
    SELECT {_EDITION_SPEC_KEY}, col_idx, raw_header, header, if(is_leftmost, column_name, NULL) AS column_name
    FROM header_row LEFT JOIN mapped USING (dataset, header)
), gate AS (
    SELECT {_EDITION_SPEC_KEY}, last_row - header_row AS span, n_names, CASE
        WHEN NOT has_sheet THEN 'sheet_missing'
        WHEN last_row IS NULL THEN 'no_columns'
        WHEN last_row < header_row OR n_matches > n_names THEN 'error'
        WHEN n_names > 0 THEN 'accepted'
        ELSE 'no_columns' END AS status
    FROM units
    LEFT JOIN (SELECT {_EDITION_SPEC_KEY}, max(row_idx) AS last_row FROM unit_cells GROUP BY ALL)
        USING ({_EDITION_SPEC_KEY})
    LEFT JOIN (SELECT {_EDITION_SPEC_KEY}, count(column_name) AS n_matches,
                      count(DISTINCT column_name) AS n_names FROM headers GROUP BY ALL)
        USING ({_EDITION_SPEC_KEY})
), accepted AS (
    SELECT {_EDITION_SPEC_KEY}, span,
           lag(fetched_at) OVER (PARTITION BY source_id, dataset ORDER BY fetched_at) AS previous_at
    FROM gate WHERE status = 'accepted'
), matches AS (
    SELECT {_EDITION_SPEC_KEY}, span, col_idx, raw_header, header, column_name, slot, pinned
    FROM accepted JOIN headers USING ({_EDITION_SPEC_KEY}) JOIN mapped USING (dataset, header, column_name)
), body AS (
    SELECT * FROM unit_cells SEMI JOIN accepted USING ({_EDITION_SPEC_KEY}) WHERE row_idx > header_row
)"""

_CLEANING_CTES = rf"""{_VALIDATION_CTES}, non_null AS (
    SELECT *, kind IN ('int', 'float')
              OR (kind = 'text' AND regexp_full_match(text, '[+-]?[0-9]+(\.[0-9]+)?')) AS is_number
    FROM body SEMI JOIN matches USING ({_EDITION_SPEC_KEY}, col_idx) WHERE kind <> 'error' AND NOT is_token
), typed AS (
    SELECT {_EDITION_SPEC_KEY}, col_idx, column_name, slot, header, count(kind) AS n_values,
           span - count(kind) AS n_nulls,
           min(row_idx) FILTER (kind = 'text') AS first_text_row, CASE
        WHEN pinned THEN 'pinned'
        WHEN count(kind) = 0 THEN 'empty'
        WHEN bool_and(is_number AND NOT contains(text, '.')) AND count(kind) = span THEN 'long'
        WHEN bool_and(is_number) THEN 'double'
        WHEN bool_and(kind = 'datetime') THEN 'timestamp'
        WHEN bool_and(kind = 'bool') THEN 'boolean'
        WHEN bool_and(kind = 'time') THEN 'time'
        ELSE 'string' END AS column_type
    FROM matches LEFT JOIN non_null USING ({_EDITION_SPEC_KEY}, col_idx)
    GROUP BY {_EDITION_SPEC_KEY}, col_idx, column_name, slot, header, pinned, span
), kept AS (
    SELECT DISTINCT {_EDITION_SPEC_KEY}, row_idx FROM non_null
), cleaned AS (
    SELECT *, CASE
        WHEN kind IS NULL OR kind = 'error' OR is_token THEN NULL
        WHEN column_type IN ('long', 'double')
        THEN rtrim(rtrim(try_cast(text AS DECIMAL(38, 10))::VARCHAR, '0'), '.')
        WHEN column_type = 'timestamp' THEN epoch_ms(try_cast(text AS TIMESTAMP))::VARCHAR
        WHEN column_type = 'boolean' THEN lower(text)
        WHEN column_type <> 'string' OR kind = 'text' THEN {strip("text")} END AS value
    FROM kept JOIN typed USING ({_EDITION_SPEC_KEY}) LEFT JOIN body USING ({_EDITION_SPEC_KEY}, row_idx, col_idx)
)"""

SCHEMA_GATE = f"""{_VALIDATION_CTES}
SELECT {_EDITION_SPEC_KEY}, status, if(status = 'accepted', n_names, 0)::INT AS n_matched FROM gate"""

NORMALIZE_HEADERS = f"{_VALIDATION_CTES} SELECT * FROM headers"

SELECT_PRESENT_COLUMNS = f"""{_VALIDATION_CTES}
SELECT {_EDITION_SPEC_KEY}, column_name, col_idx,
       (row_number() OVER (PARTITION BY {_EDITION_SPEC_KEY} ORDER BY slot) - 1)::INT AS output_idx
FROM matches"""

RENAME_COLUMNS = f"""{_VALIDATION_CTES}
SELECT dataset, raw_header, column_name, count(*) AS n_editions FROM matches GROUP BY ALL"""

HEADER_PROMOTE = f"""{_VALIDATION_CTES}
SELECT {_EDITION_SPEC_KEY}, row_idx, col_idx, raw_header, kind, text
FROM body LEFT JOIN headers USING ({_EDITION_SPEC_KEY}, col_idx)"""

NEAR_MISS_HEADERS = f"""{_VALIDATION_CTES}, missing AS (
    SELECT {_EDITION_SPEC_KEY}, column_name, header AS wanted
    FROM units JOIN mapped USING (dataset) ANTI JOIN headers USING ({_EDITION_SPEC_KEY}, column_name)
)
SELECT {_EDITION_SPEC_KEY}, missing.column_name, col_idx, raw_header,
       levenshtein({normalize_text("raw_header")}, {normalize_text("wanted")})::INT AS distance
FROM missing JOIN headers USING ({_EDITION_SPEC_KEY})
WHERE headers.column_name IS NULL AND {normalize_text("raw_header")} <> '' AND distance <= 2
QUALIFY 1 = row_number() OVER (
    PARTITION BY {_EDITION_SPEC_KEY}, missing.column_name ORDER BY distance, col_idx)"""

_HEADER_SCORE_CTES = f"""{_VALIDATION_CTES}, scores AS (
    SELECT {_EDITION_SPEC_KEY}, c.sheet AS found_sheet, row_idx AS found_row, c.sheet = u.sheet AS is_own,
           count(DISTINCT header) AS score
    FROM units u JOIN filled c USING (source_id, fetched_at) JOIN mapped USING (dataset)
    WHERE upper({strip("text")}) = header AND NOT EXISTS (
        SELECT 1 FROM dataset_specs other
        WHERE other.raw_name = u.raw_name AND other.dataset <> u.dataset AND other.sheet = c.sheet)
    GROUP BY ALL
)"""

HEADER_ROW_DETECTION = f"""{_HEADER_SCORE_CTES}
SELECT {_EDITION_SPEC_KEY}, found_sheet, found_row, coalesce(score, 0)::INT AS score,
       coalesce(found_sheet = sheet AND found_row = header_row, false) AS as_specified
FROM units LEFT JOIN scores USING ({_EDITION_SPEC_KEY})
QUALIFY 1 = row_number() OVER (
    PARTITION BY {_EDITION_SPEC_KEY} ORDER BY scores.score DESC, is_own DESC, found_sheet, found_row)"""

HEADER_DRIFT = f"""{_VALIDATION_CTES}, places AS (
    SELECT source_id, dataset, fetched_at AS seen_at, header, min(col_idx) AS place
    FROM headers WHERE header <> '' GROUP BY ALL
), compared AS (
    SELECT {_EDITION_SPEC_KEY}, header, min(place) FILTER (seen_at = previous_at) AS old_col_idx,
           min(place) FILTER (seen_at = fetched_at) AS new_col_idx
    FROM accepted JOIN places USING (source_id, dataset) WHERE previous_at IS NOT NULL GROUP BY ALL
)
SELECT {_EDITION_SPEC_KEY}, header, CASE WHEN old_col_idx IS NULL THEN 'added'
                             WHEN new_col_idx IS NULL THEN 'removed' ELSE 'moved' END AS drift,
       old_col_idx, new_col_idx
FROM compared WHERE old_col_idx IS DISTINCT FROM new_col_idx"""

INFER_COLUMN_TYPES = f"""{_CLEANING_CTES}
SELECT {_EDITION_SPEC_KEY}, column_name, column_type, n_values, n_nulls FROM typed"""

CLEAN_DATASET = f"{_CLEANING_CTES} SELECT {_EDITION_SPEC_KEY}, row_idx, column_name, value FROM cleaned"

_CANDIDATE_SHEETS = f"""{_HEADER_SCORE_CTES}, claims AS (
    SELECT scores.*, status, sheet AS own_sheet, len(list_filter(
               string_split_regex(sheet, '[ -]'),
               lambda word: {normalize_text("word")} <> '' AND contains({normalize_text("found_sheet")}, {normalize_text("word")})
           )) AS likeness
    FROM scores JOIN ({SCHEMA_GATE}) USING ({_EDITION_SPEC_KEY}) JOIN dataset_specs USING (dataset)
    WHERE score >= 2
), strongest AS (
    FROM claims QUALIFY 1 = rank() OVER (
        PARTITION BY source_id, fetched_at, found_sheet
        ORDER BY score DESC, likeness DESC, status <> 'sheet_missing')
), undisputed AS (
    FROM strongest
    QUALIFY 1 = count(DISTINCT own_sheet) OVER (PARTITION BY source_id, fetched_at, found_sheet)
)
FROM undisputed WHERE status <> 'accepted' QUALIFY 1 = row_number() OVER (
    PARTITION BY {_EDITION_SPEC_KEY} ORDER BY score DESC, likeness DESC, is_own DESC, found_sheet, found_row)"""

RECOVERED_EDITIONS = f"""
WITH moved_rows AS MATERIALIZED (
    SELECT source_id, fetched_at, dataset AS sheet, row_idx - found_row AS row_idx, cells
    FROM ({_CANDIDATE_SHEETS}) JOIN sheet_rows USING (source_id, fetched_at)
    WHERE sheet = found_sheet
), moved_specs AS MATERIALIZED (
    SELECT * REPLACE ('' AS raw_name, dataset AS sheet, 0 AS header_row) FROM dataset_specs
)
SELECT * RENAME (row_idx AS rows_below_header) FROM (
    WITH sheet_rows AS (FROM moved_rows), dataset_specs AS (FROM moved_specs),
         source_catalog AS (SELECT DISTINCT source_id, '' AS raw_name FROM moved_rows)
    FROM ({CLEAN_DATASET}))"""

PIN_STRING_TYPES = f"""{_CLEANING_CTES}
SELECT dataset, column_name, kind, count(*) AS n_values,
       count(*) FILTER (regexp_matches(value, '^0[0-9]')) AS n_leading_zeros
FROM cleaned WHERE column_type = 'pinned' AND value IS NOT NULL GROUP BY ALL"""

JSONL_SINK = f"""{_CLEANING_CTES}
SELECT dataset, '{{' || string_agg(to_json(column_name)::VARCHAR || ':' || CASE
    WHEN value IS NULL THEN 'null'
    WHEN column_type IN ('pinned', 'time', 'string') THEN to_json(value)::VARCHAR
    WHEN column_type = 'double' AND NOT contains(value, '.') THEN value || '.0'
    ELSE value END, ',' ORDER BY slot) || '}}' AS line
FROM cleaned GROUP BY {_EDITION_SPEC_KEY}, row_idx"""

DATASET_ROW_COUNTS = f"""{_CLEANING_CTES}, counts AS (
    SELECT dataset,
        (SELECT count(*) FROM gate WHERE dataset = spec.dataset) AS n_editions,
        (SELECT count(*) FROM accepted WHERE dataset = spec.dataset) AS n_accepted,
        (SELECT count(DISTINCT (source_id, fetched_at, row_idx)) FROM body
         WHERE dataset = spec.dataset) AS rows_read,
        (SELECT count(*) FROM kept WHERE dataset = spec.dataset) AS rows_kept
    FROM dataset_specs spec
)
SELECT *, rows_read - rows_kept AS rows_dropped FROM counts"""

CELL_CLEANING_AUDIT = f"""{_CLEANING_CTES}, fates AS (
    SELECT dataset, column_name, CASE
        WHEN kind IS NULL THEN 'blank' WHEN kind = 'error' THEN 'error' WHEN is_token THEN 'token'
        WHEN value IS NULL THEN 'mixed' WHEN value = '' THEN 'emptied'
        WHEN {strip("text")} <> text THEN 'stripped' ELSE 'intact' END AS fate
    FROM cleaned
)
SELECT dataset, column_name, count(*) AS n_cells, count(*) FILTER (fate = 'blank') AS n_blank,
       count(*) FILTER (fate = 'error') AS n_error, count(*) FILTER (fate = 'token') AS n_token,
       count(*) FILTER (fate = 'mixed') AS n_mixed, count(*) FILTER (fate = 'emptied') AS n_emptied,
       count(*) FILTER (fate = 'stripped') AS n_stripped,
       count(*) FILTER (fate = 'intact') AS n_intact
FROM fates GROUP BY ALL"""

MIXED_CELL_LOSSES = f"""{_CLEANING_CTES}
SELECT {_EDITION_SPEC_KEY}, row_idx, column_name, kind, text AS lost_text, first_text_row
FROM cleaned WHERE value IS NULL AND kind <> 'error' AND NOT is_token"""

COLUMN_PROFILE = f"""{_CLEANING_CTES}, counted AS (
    SELECT source_id, dataset, column_name, value, nullif(value, '') AS filled,
           count(filled) OVER (PARTITION BY source_id, dataset, column_name, value) AS times
    FROM cleaned
)
SELECT source_id, dataset, column_name, count(*) AS n_rows, count(*) - count(value) AS n_null,
       count(value) - count(filled) AS n_empty, count(DISTINCT filled) AS n_distinct,
       max(length(filled))::INT AS max_length,
       first(filled ORDER BY times DESC, filled) AS top_value, max(times) AS top_count
FROM counted GROUP BY ALL"""

STRAY_ROWS = f"""{_CLEANING_CTES}, records AS (
    SELECT {_EDITION_SPEC_KEY}, row_idx, list(value ORDER BY slot) AS record,
           count(nullif(value, '')) AS n_filled,
           bool_and(upper(nullif(value, '')) = header) AS is_header
    FROM cleaned GROUP BY ALL
)
SELECT {_EDITION_SPEC_KEY}, row_idx, CASE
    WHEN n_filled = 0 THEN 'empty'
    WHEN is_header THEN 'repeated_header'
    WHEN max(n_filled) OVER (unit ORDER BY row_idx) > 1
         AND max(n_filled) OVER (unit ORDER BY row_idx DESC) = 1 THEN 'footer'
    WHEN row_idx > min(row_idx) OVER (PARTITION BY {_EDITION_SPEC_KEY}, record) THEN 'duplicate' END AS reason
FROM records WINDOW unit AS (PARTITION BY {_EDITION_SPEC_KEY}) QUALIFY reason IS NOT NULL"""

EDITION_SIZE_CHECK = f"""{_CLEANING_CTES}, sizes AS (
    SELECT {_EDITION_SPEC_KEY}, count(row_idx) AS n_rows, median(count(row_idx)::DOUBLE) OVER (
        PARTITION BY source_id, dataset ORDER BY fetched_at
        ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS baseline
    FROM accepted LEFT JOIN kept USING ({_EDITION_SPEC_KEY}) GROUP BY {_EDITION_SPEC_KEY}
)
SELECT *, CASE WHEN baseline IS NULL THEN 'first' WHEN n_rows < baseline / 2 THEN 'shrunk'
               WHEN n_rows > baseline * 2 THEN 'grown' ELSE 'normal' END AS verdict
FROM sizes"""

UNCHANGED_EDITIONS = f"""{_CLEANING_CTES}, records AS (
    SELECT {_EDITION_SPEC_KEY}, to_json(list([column_name, value] ORDER BY slot))::VARCHAR AS record
    FROM cleaned GROUP BY {_EDITION_SPEC_KEY}, row_idx
), contents AS (
    SELECT {_EDITION_SPEC_KEY}, coalesce(string_agg(record ORDER BY record), '') AS content
    FROM accepted LEFT JOIN records USING ({_EDITION_SPEC_KEY}) GROUP BY ALL
)
SELECT {_EDITION_SPEC_KEY}, content IS DISTINCT FROM lag(content) OVER (
           PARTITION BY source_id, dataset ORDER BY fetched_at) AS changed,
       min(fetched_at) OVER (PARTITION BY source_id, dataset, content) AS first_fetched_at
FROM contents"""
