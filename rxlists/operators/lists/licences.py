"""Data quality checks and change history for the list of licensed products."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    expr,
    lit,
    max_by,
    size,
    struct,
    substring_index,
    upper,
    when,
)

from rxlists.functions.binding import evaluate_once
from rxlists.functions.codes import is_atc_code, is_valid_barcode, licence_date
from rxlists.functions.text import strip_or_null
from rxlists.operators.common.components import connected_components
from rxlists.operators.common.joins import salted_join
from rxlists.operators.common.ordered import scan_in_order
from rxlists.operators.common.similar_sets import find_similar_sets
from rxlists.operators.lists.editions import (
    EDITION_KEY,
    filter_barcoded_rows,
    detect_edition_changes,
)
from rxlists.sources.scratch import materialize
from rxlists.specs import NULL_TOKENS

# Product attribute columns of a licence row, in table order.
DETAIL_COLUMNS = [
    "urun_adi",
    "etkin_madde",
    "atc_kodu",
    "ruhsat_sahibi_firma",
    "ruhsat_no",
    "ruhsat_tarihi",
]
PRODUCT_KEY = ["site_id", "barkod"]


def validate_licences(licence_rows: DataFrame) -> DataFrame:
    """Return the distinct raw rows with validation flags, ``licence_date`` and ``failed_checks``.

    A valid barcode is required. The ATC code and date may be missing, but not malformed.
    """
    validated = licence_rows.distinct().withColumns(
        {
            "barcode": strip_or_null("barkod"),
            "code": strip_or_null("atc_kodu"),
            "date": strip_or_null("ruhsat_tarihi"),
        }
    )
    validated = validated.withColumns(
        {
            "barcode_ok": is_valid_barcode(col("barcode")),
            "atc_ok": is_atc_code(col("code")),
            "licence_date": licence_date(col("date")),
        }
    )
    failures = array(
        when(expr("NOT barcode_ok"), "barcode"),
        when(expr("code IS NOT NULL AND NOT atc_ok"), "atc_code"),
        when(expr("date IS NOT NULL AND licence_date IS NULL"), "licence_date"),
    )
    return (
        validated.withColumn("failed_checks", evaluate_once(array_compact(failures)))
        .withColumn("valid", size("failed_checks") == 0)
        .drop("barcode", "code", "date")
    )


def cast_valid_licences(validated: DataFrame) -> DataFrame:
    """Return valid ``validate_licences`` rows with trimmed strings, uppercase ATC codes and parsed dates."""
    string_columns = [
        strip_or_null(name).alias(name)
        for name in ["barkod", *DETAIL_COLUMNS]
        if name != "ruhsat_tarihi"
    ]
    valid_rows = validated.filter("valid").select(
        *EDITION_KEY, "row_idx", *string_columns, "licence_date"
    )
    return valid_rows.withColumn("atc_kodu", upper("atc_kodu"))


def find_conflicts(licence_rows: DataFrame) -> DataFrame:
    """Find duplicate barcodes within an edition and the columns in which their rows differ."""
    barcode_key = [*EDITION_KEY, "barkod"]
    product_rows = filter_barcoded_rows(licence_rows)
    # Duplicates are rare, so find them using only the keys before comparing full rows.
    duplicate_flags = product_rows.groupBy(*barcode_key).agg(
        (F.min("row_idx") < F.max("row_idx")).alias("repeats")
    )
    variants = (
        salted_join(
            product_rows,
            duplicate_flags.filter("repeats"),
            barcode_key,
            ["row_idx"],
            "left_semi",
        )
        .groupBy(*barcode_key, *DETAIL_COLUMNS)
        .agg(
            count_distinct("row_idx").alias("n_rows"), F.min("row_idx").alias("row_idx")
        )
    )

    def has_conflict(name: str) -> Column:
        value = coalesce(name, lit(""))
        return F.min(value) != F.max(value)

    return variants.groupBy(*barcode_key).agg(
        F.sum("n_rows").alias("n_rows"),
        F.min("row_idx").alias("first_row_idx"),
        count("*").alias("n_variants"),
        _concat_matching_detail_names(has_conflict).alias("differing"),
    )


def detect_product_changes(licence_rows: DataFrame) -> DataFrame:
    """Detect changes to ``DETAIL_COLUMNS`` between editions, using each barcode's first row."""
    state = struct("row_idx", struct(*DETAIL_COLUMNS).alias("details"))
    return detect_edition_changes(
        licence_rows, state, lambda states: F.min(states)["details"]
    )


def diff_editions(licence_rows: DataFrame) -> DataFrame:
    """Return the products ``added``, ``removed`` or ``changed`` per edition, with changed columns."""
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    changed_columns = _concat_matching_detail_names(
        lambda name: ~old[name].eqNullSafe(new[name])
    )
    changes = detect_product_changes(licence_rows).filter("previous_at IS NOT NULL")
    return changes.select(
        *EDITION_KEY,
        "barkod",
        "previous_at",
        change_type.alias("change_type"),
        when(change_type == "changed", changed_columns).alias("changed_columns"),
    )


def find_transfers(licence_rows: DataFrame, companies: DataFrame) -> DataFrame:
    """Find products whose licence holder changed since the site's previous edition.

    ``companies`` maps each ``name`` to its ``standard_name``, so spelling variants of the same
    company don't count as transfers. Changes to or from a missing holder (null, or a placeholder
    such as ``N/A``) are also ignored.
    """
    changes = detect_product_changes(licence_rows).selectExpr(
        *EDITION_KEY,
        "barkod",
        "new.urun_adi",
        "old.ruhsat_sahibi_firma AS old_name",
        "new.ruhsat_sahibi_firma AS new_name",
    )
    changes = materialize(changes.filter("old_name != new_name"))
    for side in ("old", "new"):
        holders = companies.selectExpr(
            f"name AS {side}_name", f"standard_name AS {side}_holder"
        )
        changes = salted_join(changes, holders, [f"{side}_name"], spread_by=PRODUCT_KEY)
        changes = changes.filter(
            ~col(f"{side}_name").isin(*NULL_TOKENS)
            & ~col(f"{side}_holder").isin(*NULL_TOKENS)
        )
    transfers = changes.filter("old_holder != new_holder")
    return transfers.select(
        *EDITION_KEY, "barkod", "urun_adi", "old_holder", "new_holder"
    )


def build_product_history(licence_rows: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per product version.

    A version covers consecutive editions with the same details and is valid until the next update
    or removal, so only the changes need to be sorted.
    """
    versions = scan_in_order(
        detect_product_changes(licence_rows).selectExpr(
            *PRODUCT_KEY, "published_at AS valid_from", "new"
        ),
        keys=PRODUCT_KEY,
        order=["valid_from"],
        following={"valid_to": col("valid_from")},
    )
    return versions.filter("new IS NOT NULL").select(
        *PRODUCT_KEY, "valid_from", "valid_to", "new.*"
    )


def get_latest_publication_by_site(licence_rows: DataFrame) -> DataFrame:
    """Return each site's latest publication time as ``latest_at``, including editions without products."""
    return licence_rows.groupBy("site_id").agg(F.max("published_at").alias("latest_at"))


def merge_sites(sites: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``get_latest_publication_by_site`` results, keeping each site's maximum ``latest_at``."""
    return (
        sites.unionByName(updates)
        .groupBy("site_id")
        .agg(F.max("latest_at").alias("latest_at"))
    )


def merge_products(
    master: DataFrame, licence_rows: DataFrame, sites: DataFrame
) -> DataFrame:
    """Upsert new rows into the master table of all products ever listed.

    Details come from a product's first row in its latest edition, so loads may arrive out of order,
    overlap, or contain partial editions. ``sites`` is the result of ``merge_sites``.
    """
    published_at = col("published_at")
    updates = filter_barcoded_rows(licence_rows).withColumns(
        {"first_seen": published_at, "last_seen": published_at}
    )
    latest_details = max_by(
        struct(*DETAIL_COLUMNS, "row_idx"), struct("last_seen", -col("row_idx"))
    )
    merged = materialize(
        master.unionByName(updates, allowMissingColumns=True)
        .groupBy(*PRODUCT_KEY)
        .agg(
            latest_details.alias("newest"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    return salted_join(merged, sites, ["site_id"], spread_by=["barkod"]).selectExpr(
        *PRODUCT_KEY,
        "newest.*",
        "first_seen",
        "last_seen",
        "last_seen = latest_at AS is_listed",
    )


def group_identities(licence_rows: DataFrame) -> DataFrame:
    """Group each site's barcodes into connected components by shared licence number.

    A group is identified by its lowest barcode. Licence numbers without a digit are placeholders and
    create no edges. Each barcode links only to its licence's lowest barcode, avoiding all-pairs edges.
    """
    licence_key = ["site_id", "ruhsat_no"]
    # Within a site, node ids sort in barcode order.
    node = concat_ws(":", "site_id", "barkod").alias("node")
    product_rows = filter_barcoded_rows(licence_rows.select(*licence_key, "barkod"))
    product_rows = materialize(product_rows.select(*licence_key, node).distinct())

    with_licence_number = product_rows.filter(col("ruhsat_no").rlike("[0-9]"))
    min_nodes = with_licence_number.groupBy(*licence_key).agg(
        F.min("node").alias("lowest")
    )
    edges = salted_join(
        with_licence_number, min_nodes, licence_key, spread_by=["node"]
    ).select("node", "lowest")
    roots = connected_components(edges)

    group_sizes = roots.groupBy("root").agg((count("*") + 1).alias("group_size"))
    members = roots.unionByName(group_sizes.selectExpr("root AS node", "root"))
    groups = salted_join(members, group_sizes, ["root"], spread_by=["node"])
    barcodes = product_rows.select("site_id", "node").distinct()
    return barcodes.join(groups, "node", "left").select(
        "site_id",
        substring_index("node", ":", -1).alias("barkod"),
        substring_index(coalesce("root", "node"), ":", -1).alias("group_barkod"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def find_similar_editions(licence_rows: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Find edition pairs, within or across sites, with barcode Jaccard similarity >= ``threshold``."""
    product_rows = filter_barcoded_rows(licence_rows.select(*EDITION_KEY, "barkod"))
    members = product_rows.select(
        struct(*EDITION_KEY).alias("set_id"), col("barkod").alias("item")
    )
    return find_similar_sets(members, threshold).selectExpr(
        "set_a.site_id AS site_a",
        "set_a.published_at AS published_a",
        "set_b.site_id AS site_b",
        "set_b.published_at AS published_b",
        "similarity",
    )


def _concat_matching_detail_names(condition: Callable[[str], Column]) -> Column:
    return concat_ws(",", *[when(condition(name), name) for name in DETAIL_COLUMNS])
