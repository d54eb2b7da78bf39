"""Shared DuckDB SQL fragments for the ``*_sql`` modules.

Those modules define the reference queries that tests compare job output against. The queries are
not optimized for scale, and no job runs them.
"""

WHITESPACE_PATTERN = r"[\t-\r\x1c-\x20\x85\p{Z}]"

DETAIL_COLUMNS = (
    "urun_adi, etkin_madde, atc_kodu, ruhsat_sahibi_firma, ruhsat_no, ruhsat_tarihi"
)


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def strip_to_null(expr: str) -> str:
    return f"nullif({strip(expr)}, '')"


def normalize_text(expr: str) -> str:
    transliterated = f"translate({expr}, 'çğıöşüÇĞİÖŞÜ', 'CGIOSUCGIOSU')"
    return f"upper(regexp_replace({transliterated}, '[^A-Za-z0-9]', '', 'g'))"


def format_detail_columns(template: str) -> str:
    """Substitute each licence detail column for ``@`` in ``template`` and join with commas."""
    return ", ".join(template.replace("@", name) for name in DETAIL_COLUMNS.split(", "))


def build_edition_calendar(table: str) -> str:
    return f"""
    SELECT *, lag(published_at) OVER site AS previous_at, lead(published_at) OVER site AS next_at,
           row_number() OVER site AS seq
    FROM (SELECT DISTINCT site_id, published_at FROM {table})
    WINDOW site AS (PARTITION BY site_id ORDER BY published_at)"""


LICENCE_CTES = f"""
tidied AS (
    SELECT DISTINCT site_id, published_at, row_idx, {strip_to_null("barkod")} AS barkod,
           {format_detail_columns(strip_to_null("@") + " AS @")}
    FROM licence_rows
), barcoded AS (
    SELECT * FROM tidied WHERE regexp_full_match(barkod, '[0-9]+')
), products AS (
    SELECT * FROM barcoded
    QUALIFY row_idx = min(row_idx) OVER (PARTITION BY site_id, published_at, barkod)
), editions AS ({build_edition_calendar("licence_rows")}
), latest AS (
    SELECT site_id, published_at FROM editions WHERE next_at IS NULL
)"""

PRICE_CTES = rf"""
amounts AS (
    SELECT DISTINCT site_id, published_at, row_idx, {strip_to_null("ilac_adi")} AS ilac_adi,
           {strip_to_null("firma_adi")} AS firma_adi, {strip_to_null("gercek_kaynak_fiyat")} AS written,
           {strip("regexp_replace(written, '€$', '')")} AS amount
    FROM price_rows
), prices AS (
    SELECT *, try_cast(CASE
        WHEN regexp_full_match(amount, '[0-9]+(\.[0-9]+)?') THEN amount
        WHEN regexp_full_match(amount, '([0-9]+|[0-9]{{1,3}}(\.[0-9]{{3}})+),[0-9]+')
        THEN replace(replace(amount, '.', ''), ',', '.') END AS DECIMAL(30, 2)) AS unbounded,
        CASE WHEN unbounded < 10000000000000000 THEN unbounded::DECIMAL(18, 2) END AS price
    FROM amounts
)"""

PRESCRIPTION_CTES = f"""
prescribed AS (
    SELECT DISTINCT site_id, published_at, is_active, row_idx, {strip_to_null("barkod")} AS barkod,
           {strip_to_null("atc_kodu")} AS atc_kodu, {strip_to_null("firma_adi")} AS firma_adi,
           {strip_to_null("recete_turu")} AS recete_turu
    FROM prescription_rows WHERE regexp_full_match({strip("barkod")}, '[0-9]+')
)"""
