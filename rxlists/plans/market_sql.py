"""DuckDB reference queries for testing the cross-list jobs."""

from string import ascii_lowercase, ascii_uppercase

from rxlists.plans.shared_sql import (
    LICENCE_CTES,
    PRESCRIPTION_CTES,
    PRICE_CTES,
    WHITESPACE_PATTERN,
    normalize_text,
    strip,
)
from rxlists.specs import NULL_TOKENS

LIST_RECONCILIATION = f"""
WITH {LICENCE_CTES}, {PRESCRIPTION_CTES}, licensed AS (
    SELECT * FROM products SEMI JOIN latest USING (site_id, published_at)
    WHERE site_id IN (SELECT site_id FROM prescription_rows)
), active AS (
    SELECT * FROM prescribed p
    WHERE is_active AND site_id IN (SELECT site_id FROM licence_rows) AND published_at = (
        SELECT max(published_at) FROM prescription_rows WHERE site_id = p.site_id)
    QUALIFY row_idx = min(row_idx) OVER (PARTITION BY site_id, barkod)
)
SELECT site_id, barkod,
       CASE WHEN l.row_idx IS NULL THEN 'prescription_only'
            WHEN a.row_idx IS NULL THEN 'licence_only' ELSE 'both' END AS presence,
       {normalize_text("l.atc_kodu")} <> {normalize_text("a.atc_kodu")} AS atc_differs,
       {normalize_text("ruhsat_sahibi_firma")} <> {normalize_text("firma_adi")} AS firm_differs
FROM licensed l FULL JOIN active a USING (site_id, barkod)"""

PRODUCT_CATALOG = f"""
WITH {LICENCE_CTES}, {PRESCRIPTION_CTES}, {PRICE_CTES}, listed AS (
    SELECT site_id, published_at, barkod, urun_adi, nullif({normalize_text("urun_adi")}, '') AS name,
        (SELECT max(published_at) FROM prescription_rows
         WHERE site_id = p.site_id AND published_at <= p.published_at) AS prescribed_at,
        (SELECT max(published_at) FROM price_rows
         WHERE site_id = p.site_id AND published_at <= p.published_at) AS priced_at
    FROM products p
), statuses AS (
    SELECT DISTINCT ON (site_id, published_at, barkod)
           site_id, published_at AS prescribed_at, barkod, is_active, recete_turu
    FROM prescribed ORDER BY is_active DESC, row_idx
), priced AS (
    SELECT site_id, published_at AS priced_at, {normalize_text("ilac_adi")} AS name,
           arg_min(price, row_idx) AS price
    FROM prices WHERE price > 0 GROUP BY ALL
)
SELECT site_id, published_at, barkod, urun_adi, is_active, recete_turu, price
FROM listed LEFT JOIN statuses USING (site_id, prescribed_at, barkod)
            LEFT JOIN priced USING (site_id, priced_at, name)"""

PRICE_NAME_MATCHING = f"""
WITH {LICENCE_CTES}, names AS (
    SELECT DISTINCT site_id, {strip("ilac_adi")} AS ilac_adi, {normalize_text("ilac_adi")} AS folded
    FROM price_rows
), candidates AS (
    SELECT DISTINCT site_id, barkod, {normalize_text("urun_adi")} AS folded FROM barcoded
)
SELECT n.site_id, ilac_adi, barkod, levenshtein(n.folded, c.folded)::INT AS distance
FROM names n LEFT JOIN candidates c
    ON n.site_id = c.site_id AND c.folded <> '' AND levenshtein(n.folded, c.folded) <= 2
    AND regexp_extract_all(n.folded, '[0-9]') = regexp_extract_all(c.folded, '[0-9]')
WHERE n.folded <> ''
QUALIFY row_number() OVER (PARTITION BY n.site_id, ilac_adi ORDER BY distance, barkod) = 1"""

COMPANY_NAME_CLUSTERS = f"""
WITH RECURSIVE mentions AS (
    SELECT ruhsat_sahibi_firma AS raw FROM (SELECT DISTINCT * FROM licence_rows)
    UNION ALL SELECT firma_adi FROM (SELECT DISTINCT * FROM price_rows)
    UNION ALL SELECT firma_adi FROM (SELECT DISTINCT * FROM prescription_rows)
), names AS (
    SELECT {strip("raw")} AS name, {normalize_text("raw")} AS form, count(*) AS n_rows
    FROM mentions WHERE form <> '' GROUP BY ALL
), long_forms AS (
    SELECT DISTINCT form FROM names WHERE length(form) >= 8
), links AS (
    SELECT a.form AS reached, b.form AS neighbour
    FROM long_forms a JOIN long_forms b ON levenshtein(a.form, b.form) = 1
), reach AS (
    SELECT form, form AS reached FROM names
    UNION
    SELECT form, neighbour FROM reach JOIN links USING (reached)
)
SELECT name, n_rows, first(name) OVER (members ORDER BY n_rows DESC, name) AS standard_name,
       count(*) OVER members AS cluster_size
FROM names JOIN (SELECT form, min(reached) AS lowest FROM reach GROUP BY ALL) USING (form)
WINDOW members AS (PARTITION BY lowest)"""

LICENCE_TRANSFERS = f"""
WITH {LICENCE_CTES}, held AS (
    SELECT * FROM products JOIN editions USING (site_id, published_at)
    JOIN ({COMPANY_NAME_CLUSTERS}) ON name = ruhsat_sahibi_firma
)
SELECT site_id, later.published_at, barkod, later.urun_adi, earlier.standard_name AS old_holder,
       later.standard_name AS new_holder
FROM held earlier JOIN held later USING (site_id, barkod)
WHERE later.seq = earlier.seq + 1 AND old_holder <> new_holder
    AND NOT list_has_any([earlier.name, later.name, old_holder, new_holder], {[*NULL_TOKENS]})"""

_CURRENT_PRODUCT_CTES = f"""
WITH {LICENCE_CTES}, on_market AS (
    SELECT *, nullif({normalize_text("ruhsat_sahibi_firma")}, '') AS holder
    FROM products SEMI JOIN latest USING (site_id, published_at)
)"""

ATC_ROLLUP = f"""{_CURRENT_PRODUCT_CTES}, levels AS (
    SELECT *, unnest([1, 2, 3, 4, 5]) AS atc_level, unnest([1, 3, 4, 5, 7]) AS width
    FROM on_market WHERE regexp_full_match(atc_kodu, '[A-Za-z][0-9]{{2}}[A-Za-z]{{2}}[0-9]{{2}}')
)
SELECT atc_level, upper(left(atc_kodu, width)) AS atc_prefix, count(*) AS n_products,
       count(DISTINCT site_id) AS n_sites, count(DISTINCT holder) AS n_holders
FROM levels GROUP BY ALL"""

SUBSTANCE_SUPPLIERS = f"""{_CURRENT_PRODUCT_CTES}, pieces AS (
    SELECT DISTINCT site_id, barkod, holder, {normalize_text("piece")} AS substance
    FROM (SELECT *, unnest(regexp_split_to_array(etkin_madde, '[+,/]')) AS piece FROM on_market)
    WHERE substance <> ''
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY site_id, barkod) AS n_substances,
           count(holder) OVER (PARTITION BY site_id, substance, holder) AS held
    FROM pieces
)
SELECT site_id, substance, count(*) AS n_products,
       count(*) FILTER (n_substances > 1) AS n_combinations, count(DISTINCT holder) AS n_holders,
       first(holder ORDER BY held DESC, holder) AS top_holder, max(held) / count(*) AS top_share
FROM counted GROUP BY ALL"""

EQUIVALENT_PRODUCTS = rf"""{_CURRENT_PRODUCT_CTES}, named AS (
    SELECT site_id, barkod, is_active, price,
           list_sort(list_distinct(list_transform(
               regexp_split_to_array(etkin_madde, '[+,/]'), lambda part: nullif({normalize_text("part")}, '')
           ))) AS substances,
           regexp_extract(
               ' ' || regexp_replace(split_part(c.urun_adi, '(', 1), '{WHITESPACE_PATTERN}+', ' ', 'g') || ' ',
               '^.*?( [0-9].*)? ([0-9]+) (.*)$', ['amount', 'pack', 'form']) AS parts
    FROM on_market JOIN ({PRODUCT_CATALOG}) c USING (site_id, published_at, barkod)
), presented AS (
    SELECT *, try_cast(parts.pack AS INT) AS pack_size, {normalize_text("parts.form")} AS dosage_form,
           translate(parts.amount, ',{ascii_lowercase} ', '.{ascii_uppercase}') AS strength
    FROM named
), priced_units AS (
    SELECT *, (((price * 20000::HUGEINT)::HUGEINT + pack_size) // (2::HUGEINT * pack_size) * 0.0001)
               ::DECIMAL(20, 4) AS unit_price
    FROM presented
    WHERE len(substances) > 0 AND strength <> '' AND dosage_form <> '' AND pack_size > 0
)
SELECT site_id, barkod, strength, dosage_form, pack_size, min(barkod) OVER alike AS group_barkod,
       count(*) OVER alike AS group_size, unit_price,
       arg_min(barkod, (unit_price, barkod)) FILTER (is_active AND unit_price IS NOT NULL)
           OVER alike AS cheapest_barkod
FROM priced_units WINDOW alike AS (PARTITION BY site_id, substances, strength, dosage_form)"""
