"""DuckDB reference queries for testing the jobs on the exported lists."""

from rxlists.plans.shared_sql import (
    DETAIL_COLUMNS,
    LICENCE_CTES,
    PRICE_CTES,
    format_detail_columns,
    strip,
)

_PRESCRIPTION_TEXT_COLUMNS = (
    "urun_adi, barkod, atc_kodu, atc_adi, firma_adi, recete_turu"
)


def _nullify_tokens(columns: str, dataset: str) -> str:
    tokens = f"(SELECT null_tokens FROM dataset_specs WHERE dataset = '{dataset}')"
    return ", ".join(
        f"if(list_contains({tokens}, {name}), NULL, {name}) AS {name}"
        for name in columns.split(", ")
    )


CLEAN_NAMED_TABLE = f"""
SELECT site_id, published_at, row_idx, {strip("barkod")} AS barkod,
       {format_detail_columns(strip("@") + " AS @")}
FROM (SELECT * REPLACE ({_nullify_tokens("barkod, " + DETAIL_COLUMNS, "licensed_products")})
      FROM licence_rows)
WHERE coalesce(barkod, {DETAIL_COLUMNS}) IS NOT NULL"""

NULL_TOKENS = f"""
SELECT * REPLACE ({_nullify_tokens("ilac_adi, firma_adi, gercek_kaynak_fiyat", "drug_prices")})
FROM price_rows"""

DROP_EMPTY_ROWS = f"""
SELECT * FROM prescription_rows WHERE coalesce({_PRESCRIPTION_TEXT_COLUMNS}) IS NOT NULL"""

STRIP_TEXT = f"""
SELECT * REPLACE ({", ".join(f"{strip(c)} AS {c}" for c in _PRESCRIPTION_TEXT_COLUMNS.split(", "))})
FROM prescription_rows"""

_VALIDATION_CTES = rf"""
WITH {LICENCE_CTES}, dated AS (
    SELECT *, CASE
        WHEN regexp_full_match(ruhsat_tarihi, '-?[0-9]+')
        THEN try(epoch_ms(ruhsat_tarihi::BIGINT)::DATE)
        WHEN regexp_full_match(ruhsat_tarihi, '[0-9]{{2}}\.[0-9]{{2}}\.[0-9]{{4}}')
        THEN try_strptime(ruhsat_tarihi, '%d.%m.%Y')::DATE END AS any_date
    FROM tidied
), checked AS (
    SELECT *,
        coalesce(regexp_full_match(barkod, '[0-9]{{13}}') AND list_sum(
            [try_cast(barkod[i] AS INT) * if(i % 2 = 1, 1, 3) FOR i IN range(1, 14)]) % 10 = 0,
            false) AS barcode_ok,
        coalesce(regexp_full_match(atc_kodu, '[A-Za-z][0-9]{{2}}[A-Za-z]{{2}}[0-9]{{2}}'), false)
            AS atc_ok,
        if(year(any_date) BETWEEN 1900 AND 2099, any_date, NULL) AS licence_date,
        barcode_ok AND (atc_kodu IS NULL OR atc_ok)
            AND (ruhsat_tarihi IS NULL OR licence_date IS NOT NULL) AS valid
    FROM dated
)"""

LICENCE_VALIDATION = f"""{_VALIDATION_CTES}
SELECT site_id, published_at, row_idx, barcode_ok, atc_ok, licence_date, valid FROM checked"""

JSON_RECORD = f"""{_VALIDATION_CTES}
SELECT site_id, published_at, row_idx, to_json(struct_pack(
    barkod, urun_adi, etkin_madde, atc_kodu := upper(atc_kodu), ruhsat_sahibi_firma, ruhsat_no,
    licence_date := epoch_ms(licence_date)))::VARCHAR AS line
FROM checked WHERE valid"""

PRICE_PARSE = f"""
WITH {PRICE_CTES}
SELECT site_id, published_at, row_idx, price,
       CASE WHEN written IS NULL THEN 'missing' WHEN price IS NULL THEN 'invalid' ELSE 'ok' END
           AS status
FROM prices"""
