"""Definitions of five Turkish medicines register lists and the six datasets derived from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    format_string,
    get,
    lit,
    raise_error,
    struct,
)

from rxlists.specs import ColumnSpec, DatasetSpec

# Maps each list name, in polling order, to the fixed file name of its current workbook.
RAW_NAMES = {
    "Ruhsatli_Urunler": "ruhsatli_ilaclar_listesi.xlsx",
    "Fiyat_Listesi": "ilac_fiyat_listesi.xlsx",
    "SKRS_E-Recete": "skrs_erecete_listesi.xlsx",
    "Etkin_Madde": "etkin_madde_listesi.xlsx",
    "Yurtdisi_Etkin_Madde": "yurtdisi_etkin_madde_listesi.xlsx",
}

# Default page path for each list. A site's catalog can override it.
PAGE_PATHS = {
    "Ruhsatli_Urunler": "/dinamikmodul/85",
    "Fiyat_Listesi": "/dinamikmodul/100",
    "SKRS_E-Recete": "/dinamikmodul/43",
    "Etkin_Madde": "/dinamikmodul/108",
    "Yurtdisi_Etkin_Madde": "/dinamikmodul/126",
}

# Column mapping shared by the active and passive e-prescription sheets.
_PRESCRIPTION_COLUMNS = (
    ColumnSpec("İLAÇ ADI", "urun_adi"),
    ColumnSpec("BARKOD", "barkod", pinned=True),
    ColumnSpec("ATC KODU", "atc_kodu"),
    ColumnSpec("ATC ADI", "atc_adi"),
    ColumnSpec("FİRMA ADI", "firma_adi"),
    ColumnSpec("REÇETE TÜRÜ", "recete_turu"),
)

# Sheet name, header row and headers (as published), plus the output names, for each dataset.
STANDARD_SPECS = (
    DatasetSpec(
        dataset="drug_prices",
        raw_name="ilac_fiyat_listesi.xlsx",
        sheet="REFERANS BAZLI İLAÇ LİSTESİ",
        header_row=1,
        output_name="ilac_fiyatlari.jsonl",
        column_map=(
            ColumnSpec("İLAÇ ADI", "ilac_adi", pinned=True),
            ColumnSpec("FİRMA ADI", "firma_adi", pinned=True),
            ColumnSpec("GERÇEK KAYNAK FİYAT", "gercek_kaynak_fiyat", pinned=True),
        ),
    ),
    DatasetSpec(
        dataset="licensed_products",
        raw_name="ruhsatli_ilaclar_listesi.xlsx",
        sheet="RUHSATLI ÜRÜNLER LİSTESİ",
        header_row=5,
        output_name="ruhsatli_urunler.jsonl",
        column_map=(
            ColumnSpec("BARKOD", "barkod", pinned=True),
            ColumnSpec("ÜRÜN ADI", "urun_adi"),
            ColumnSpec("ETKİN MADDE", "etkin_madde"),
            ColumnSpec("ATC KODU", "atc_kodu"),
            ColumnSpec("RUHSAT SAHİBİ FİRMA", "ruhsat_sahibi_firma"),
            ColumnSpec("RUHSAT NUMARASI", "ruhsat_no", pinned=True),
            ColumnSpec("RUHSAT TARİHİ", "ruhsat_tarihi"),
        ),
    ),
    DatasetSpec(
        dataset="active_substances",
        raw_name="etkin_madde_listesi.xlsx",
        sheet="Sheet1",
        header_row=5,
        output_name="etkin_maddeler.jsonl",
        column_map=(
            ColumnSpec("ETKİN MADDE", "etkin_madde_adi"),
            ColumnSpec("KODU", "basvuru_dosyasi_sayisi"),
        ),
    ),
    DatasetSpec(
        dataset="eprescription_active",
        raw_name="skrs_erecete_listesi.xlsx",
        sheet="AKTİF ÜRÜNLER LİSTESİ",
        header_row=2,
        output_name="skrs_aktif_urunler.jsonl",
        column_map=_PRESCRIPTION_COLUMNS,
    ),
    DatasetSpec(
        dataset="eprescription_passive",
        raw_name="skrs_erecete_listesi.xlsx",
        sheet="PASİF ÜRÜNLER LİSTESİ",
        header_row=2,
        output_name="skrs_pasif_urunler.jsonl",
        column_map=_PRESCRIPTION_COLUMNS,
    ),
    DatasetSpec(
        dataset="foreign_substances",
        raw_name="yurtdisi_etkin_madde_listesi.xlsx",
        sheet="YD-ETKIN MADDE LISTESI",
        header_row=1,
        output_name="yurtdisi_etkin_maddeler.jsonl",
        column_map=(
            ColumnSpec("ETKİN MADDE ADI", "etkin_madde"),
            ColumnSpec("HASTALIK/TANI", "hastalik_tani"),
            ColumnSpec("KISITLAMA", "kisitlama"),
        ),
    ),
)


def build_standard_lists() -> Column:
    """Build an array of ``(source_name, ordinal, page_path, raw_name)`` structs, one per list."""
    return array(
        *[
            struct(
                lit(source_name).alias("source_name"),
                lit(ordinal).alias("ordinal"),
                lit(PAGE_PATHS[source_name]).alias("page_path"),
                lit(raw_name).alias("raw_name"),
            )
            for ordinal, (source_name, raw_name) in enumerate(RAW_NAMES.items())
        ]
    )


def standard_catalog(pages: DataFrame) -> DataFrame:
    """Build a ``source_catalog`` by adding standard list metadata to a table of listing pages.

    ``pages`` must have ``source_id``, ``site_id``, ``base_url`` and a ``source_name`` that is a key
    of ``RAW_NAMES``. A missing or null ``page_path`` defaults to the list's standard path.
    """
    position = array_position(build_standard_lists()["source_name"], col("source_name"))
    list_metadata = coalesce(
        get(build_standard_lists(), position - 1),
        raise_error(format_string("%s is not a standard list", "source_name")),
    )
    path_override = col("page_path") if "page_path" in pages.columns else lit(None)
    return pages.withColumns(
        {
            "ordinal": list_metadata["ordinal"],
            "page_path": coalesce(path_override, list_metadata["page_path"]),
            "raw_name": list_metadata["raw_name"],
        }
    )
