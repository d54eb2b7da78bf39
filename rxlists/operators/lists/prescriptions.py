"""Track e-prescription status changes and join the list with the licence and price lists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    expr,
    get,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from rxlists.functions.text import fold, fold_or_null
from rxlists.operators.common.joins import salted_join
from rxlists.operators.common.ordered import first_row_per_group
from rxlists.operators.lists.editions import (
    EDITION_KEY,
    filter_barcoded_rows,
    detect_edition_changes,
    join_editions_as_of,
    deduplicate_products,
)
from rxlists.operators.lists.prices import filter_priced_rows
from rxlists.sources.scratch import materialize

# Barcode statuses, indexed by a bitmask ORed over the barcode's rows (1 = active, 2 = passive).
_STATUSES = ["absent", "active", "passive", "both"]


def find_status_changes(prescription_rows: DataFrame) -> DataFrame:
    """Find barcodes that changed between ``active``, ``passive``, ``both`` and ``absent``."""

    def decode_status(mask_col: str) -> Column:
        return get(lit(_STATUSES), zeroifnull(mask_col)).alias(f"{mask_col}_status")

    rows = prescription_rows.select(*EDITION_KEY, "row_idx", "is_active", "barkod")
    changes = detect_edition_changes(
        rows, when(col("is_active"), 1).otherwise(2), bit_or
    )
    return changes.filter("previous_at IS NOT NULL").select(
        *EDITION_KEY,
        "barkod",
        "previous_at",
        decode_status("old"),
        decode_status("new"),
    )


def reconcile_lists(licence_rows: DataFrame, prescription_rows: DataFrame) -> DataFrame:
    """Compare the latest licence list with the latest active e-prescription list, by barcode.

    Only sites that publish both lists are included. ATC codes and company names are compared after
    folding, and only where both lists have a value.
    """

    def get_latest_dates(df: DataFrame, list_name: str) -> DataFrame:
        return df.groupBy("site_id").agg(F.max("published_at").alias(list_name))

    site_dates = get_latest_dates(licence_rows, "licence").join(
        get_latest_dates(prescription_rows, "prescription"), "site_id"
    )

    def get_latest_products(
        df: DataFrame, list_name: str, company_col: str
    ) -> DataFrame:
        latest = site_dates.select("site_id", col(list_name).alias("published_at"))
        latest_rows = salted_join(
            df, latest, EDITION_KEY, spread_by=["row_idx"], how="left_semi"
        )
        attributes = struct(
            fold("atc_kodu").alias("code"), fold(company_col).alias("company")
        )
        return deduplicate_products(latest_rows, "atc_kodu", company_col).select(
            "site_id", "barkod", attributes.alias(list_name)
        )

    licensed = get_latest_products(licence_rows, "licence", "ruhsat_sahibi_firma")
    prescribable = get_latest_products(
        prescription_rows.filter("is_active"), "prescription", "firma_adi"
    )
    presence = (
        when(col("prescription").isNull(), "licence_only")
        .when(col("licence").isNull(), "prescription_only")
        .otherwise("both")
    )
    return licensed.join(prescribable, ["site_id", "barkod"], "full").select(
        "site_id",
        "barkod",
        presence.alias("presence"),
        expr("licence.code != prescription.code").alias("atc_differs"),
        expr("licence.company != prescription.company").alias("firm_differs"),
    )


def build_catalog(
    licence_rows: DataFrame,
    prescription_rows: DataFrame,
    price_rows: DataFrame,
    *extra_cols: str,
) -> DataFrame:
    """Enrich each licence edition's products with prescription status and price as of that edition.

    Only the site's latest edition of each other list as of that time is used, with no fallback to
    older editions. Prescriptions join on barcode, preferring active rows. Prices join on folded
    name. ``extra_cols`` lists additional licence columns to keep.
    """
    as_of_editions = join_editions_as_of(
        licence_rows, prescribed_at=prescription_rows, priced_at=price_rows
    )
    dated_rows = salted_join(
        licence_rows, as_of_editions, EDITION_KEY, spread_by=["row_idx"]
    )
    products = deduplicate_products(
        dated_rows, "urun_adi", *extra_cols, "prescribed_at", "priced_at"
    )
    products = materialize(products.withColumn("name", fold_or_null("urun_adi")))

    status_key = ["site_id", "prescribed_at", "barkod"]
    prescriptions = filter_barcoded_rows(
        prescription_rows.select(
            *EDITION_KEY, "barkod", "row_idx", "is_active", "recete_turu"
        )
    ).withColumnRenamed("published_at", "prescribed_at")
    statuses = first_row_per_group(
        prescriptions, status_key, [~col("is_active"), "row_idx"]
    ).drop("row_idx")

    price_key = ["site_id", "priced_at", "name"]
    priced_rows = filter_priced_rows(price_rows).withColumns(
        {"priced_at": col("published_at"), "name": fold("ilac_adi")}
    )
    prices = priced_rows.groupBy(*price_key).agg(
        min_by("price", "row_idx").alias("price")
    )

    salt_cols = ["published_at", "barkod"]
    products = materialize(
        salted_join(products, statuses, status_key, salt_cols, "left")
    )
    return salted_join(products, prices, price_key, salt_cols, "left").select(
        *EDITION_KEY,
        "barkod",
        "urun_adi",
        "is_active",
        "recete_turu",
        "price",
        *extra_cols,
    )
