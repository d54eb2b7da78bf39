"""DuckDB reference queries for testing the product history jobs."""

from rxlists.plans.shared_sql import (
    DETAIL_COLUMNS,
    LICENCE_CTES,
    PRESCRIPTION_CTES,
    PRICE_CTES,
    build_edition_calendar,
    format_detail_columns,
    normalize_text,
)
from rxlists.specs import NULL_TOKENS

BARCODE_CONFLICTS = f"""
WITH {LICENCE_CTES}
SELECT site_id, published_at, barkod, count(*) AS n_rows, min(row_idx) AS first_row_idx,
       count(DISTINCT [{DETAIL_COLUMNS}]) AS n_variants,
       concat_ws(',', {format_detail_columns("if(count(DISTINCT [@]) > 1, '@', NULL)")}) AS differing
FROM barcoded GROUP BY ALL HAVING count(*) > 1"""

LICENCE_EDITION_DIFF = f"""
WITH {LICENCE_CTES}, earlier AS (
    SELECT products.* REPLACE (next_at AS published_at)
    FROM products JOIN editions USING (site_id, published_at)
), compared AS (
    SELECT site_id, published_at, barkod,
           CASE WHEN a.row_idx IS NULL THEN 'added' WHEN b.row_idx IS NULL THEN 'removed'
                ELSE 'changed' END AS change_type,
           concat_ws(',', {format_detail_columns("if(a.@ IS DISTINCT FROM b.@, '@', NULL)")}) AS differing
    FROM earlier a FULL JOIN products b USING (site_id, published_at, barkod)
)
SELECT site_id, published_at, barkod, previous_at, change_type,
       if(change_type = 'changed', differing, NULL) AS changed_columns
FROM compared JOIN editions USING (site_id, published_at)
WHERE previous_at IS NOT NULL AND (change_type <> 'changed' OR differing <> '')"""

PRODUCT_MASTER_UPSERT = f"""
WITH {LICENCE_CTES}
SELECT site_id, barkod, {DETAIL_COLUMNS}, min(published_at) OVER product AS first_seen,
       published_at AS last_seen, next_at IS NULL AS is_listed
FROM products JOIN editions USING (site_id, published_at)
WINDOW product AS (PARTITION BY site_id, barkod)
QUALIFY published_at = max(published_at) OVER product"""

PRODUCT_HISTORY = f"""
WITH {LICENCE_CTES}, runs AS (
    SELECT *, seq - row_number() OVER (PARTITION BY site_id, barkod, {DETAIL_COLUMNS} ORDER BY seq) AS run
    FROM products JOIN editions USING (site_id, published_at)
)
SELECT site_id, barkod, min(published_at) AS valid_from, last(next_at ORDER BY seq) AS valid_to,
       {DETAIL_COLUMNS}
FROM runs GROUP BY site_id, barkod, {DETAIL_COLUMNS}, run"""

PRODUCT_IDENTITY_GROUPS = f"""
WITH RECURSIVE {LICENCE_CTES}, numbered AS (
    SELECT DISTINCT site_id, barkod, ruhsat_no
    FROM barcoded WHERE regexp_matches(ruhsat_no, '[0-9]')
), links AS (
    SELECT DISTINCT site_id, a.barkod AS reached, b.barkod AS neighbour
    FROM numbered a JOIN numbered b USING (site_id, ruhsat_no)
), reach AS (
    SELECT site_id, barkod, barkod AS reached FROM barcoded
    UNION
    SELECT site_id, barkod, neighbour FROM reach JOIN links USING (site_id, reached)
)
SELECT site_id, barkod, min(reached) AS group_barkod, count(DISTINCT reached) AS group_size
FROM reach GROUP BY ALL"""

_PRICE_SERIES_CTES = f"""
WITH {PRICE_CTES}, series AS (
    SELECT site_id, ilac_adi, published_at, min(row_idx) AS row_idx,
           arg_min(price, row_idx) AS price
    FROM prices WHERE ilac_adi IS NOT NULL AND price > 0 GROUP BY ALL
)"""

PRICE_OUTLIERS = f"""{_PRICE_SERIES_CTES}, compared AS (
    SELECT *, lag(price) OVER drug AS earlier, lead(price) OVER drug AS later,
           greatest(earlier, later) AS usual_price,
           greatest(1, pow(10, round(log10(price / usual_price))))::HUGEINT AS shift,
           (((price * 200::HUGEINT)::HUGEINT + shift) // (2 * shift) * 0.01)::DECIMAL(18, 2)
               AS shifted
    FROM series WINDOW drug AS (PARTITION BY site_id, ilac_adi ORDER BY published_at)
)
SELECT * EXCLUDE (earlier, later, shift, shifted),
       CASE WHEN price = floor(price) AND (abs(shifted - earlier) * 4::HUGEINT <= earlier
           OR abs(shifted - later) * 4::HUGEINT <= later) THEN shifted END AS suggested_price,
       earlier IS NOT NULL AND later IS NOT NULL AS confirmed
FROM compared WHERE price >= usual_price * 5::HUGEINT
    AND {normalize_text("ilac_adi")} <> '' AND ilac_adi NOT IN {NULL_TOKENS}"""

PRICE_CHANGES = f"""{_PRICE_SERIES_CTES}
SELECT site_id, ilac_adi, published_at, lag(published_at) OVER drug AS previous_at,
       lag(price) OVER drug AS old_price, price AS new_price,
       price::DOUBLE / old_price::DOUBLE AS ratio
FROM series WINDOW drug AS (PARTITION BY site_id, ilac_adi ORDER BY published_at)
QUALIFY old_price <> new_price"""

PRESCRIPTION_STATUS_CHANGES = f"""
WITH {PRESCRIPTION_CTES}, editions AS ({build_edition_calendar("prescription_rows")}
), statuses AS (
    SELECT site_id, published_at AS seen_at, barkod,
           CASE WHEN bool_and(is_active) THEN 'active' WHEN bool_or(is_active) THEN 'both'
                ELSE 'passive' END AS status
    FROM prescribed GROUP BY ALL
)
SELECT site_id, published_at, barkod, previous_at,
       coalesce(min(status) FILTER (seen_at = previous_at), 'absent') AS old_status,
       coalesce(min(status) FILTER (seen_at = published_at), 'absent') AS new_status
FROM editions JOIN statuses USING (site_id) WHERE previous_at IS NOT NULL
GROUP BY ALL HAVING old_status <> new_status"""
