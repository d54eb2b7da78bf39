"""Fuzzy matching of product and company names across the lists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    md5,
    min_by,
    regexp_replace,
    struct,
)

from rxlists.functions.text import fold, strip
from rxlists.operators.common.components import connected_components
from rxlists.operators.common.edit_distance import (
    edit_distance_join,
    find_one_edit_links,
)
from rxlists.operators.common.joins import salted_join
from rxlists.operators.common.ordered import first_row_per_group
from rxlists.operators.lists.editions import EDITION_KEY, filter_barcoded_rows
from rxlists.sources.scratch import materialize

# Below this length, a one-letter difference is more likely a different company than a typo.
MIN_TYPO_LENGTH = 8


def match_price_names(
    price_rows: DataFrame, licence_rows: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Match each price list name to the barcode of the site's closest licensed product, if any.

    Folded names must contain the same digits, so that strength and pack size agree, and be at most
    ``max_distance`` edits apart. Ties go to the lowest barcode. Most names match exactly, so only
    the unmatched ones go through the edit distance join.
    """
    name_key = ["site_id", "text"]
    names = price_rows.select("site_id", strip("ilac_adi").alias("ilac_adi")).distinct()
    names = materialize(names.withColumn("text", fold("ilac_adi")).filter("text != ''"))
    products = filter_barcoded_rows(
        licence_rows.select("site_id", "urun_adi", "barkod").distinct()
    )
    candidates = materialize(
        products.groupBy("site_id", fold("urun_adi").alias("candidate"))
        .agg(F.min("barkod").alias("barkod"))
        .filter("candidate != ''")
    )

    exact = candidates.selectExpr(
        "site_id", "candidate AS text", "barkod", "0 AS distance"
    )
    unmatched = names.select(*name_key).distinct().join(exact, name_key, "left_anti")
    pairs = edit_distance_join(
        materialize(unmatched.withColumn("digits", _extract_digits("text"))),
        candidates.withColumn("digits", _extract_digits("candidate")),
        within=["site_id", "digits"],
        max_distance=max_distance,
    )
    nearest = first_row_per_group(
        pairs.select(*exact.columns), name_key, ["distance", "barkod"]
    )
    return salted_join(
        names, exact.unionByName(nearest), name_key, ["ilac_adi"], "left"
    ).select("site_id", "ilac_adi", "barkod", "distance")


def cluster_companies(
    licence_rows: DataFrame, price_rows: DataFrame, prescription_rows: DataFrame
) -> DataFrame:
    """Cluster company name variants and label each cluster with its most frequent spelling.

    Two names are linked if their folded forms are equal, or are at least ``MIN_TYPO_LENGTH``
    characters long and one edit apart. Each cluster is a connected component of these links.
    """

    def select_mentions(
        df: DataFrame, company_col: str, *position_cols: str
    ) -> DataFrame:
        return (
            df.select(*EDITION_KEY, *position_cols, company_col)
            .distinct()
            .select(strip(company_col))
        )

    all_mentions = (
        select_mentions(licence_rows, "ruhsat_sahibi_firma", "row_idx")
        .union(select_mentions(price_rows, "firma_adi", "row_idx"))
        .union(select_mentions(prescription_rows, "firma_adi", "is_active", "row_idx"))
        .toDF("name")
    )
    counts = all_mentions.groupBy("name").agg(count("*").alias("n_rows"))
    names = materialize(
        counts.withColumn("text", fold("name")).withColumn("node", md5("text"))
    )
    names = names.filter("text != ''")
    nodes = names.filter(length("text") >= MIN_TYPO_LENGTH).selectExpr(
        "node AS id", "text"
    )
    components = connected_components(find_one_edit_links(nodes.distinct()))
    members = materialize(
        salted_join(names, components, ["node"], spread_by=["name"], how="left").select(
            "name", "n_rows", coalesce("root", "node").alias("cluster")
        )
    )
    clusters = members.groupBy("cluster").agg(
        min_by("name", struct(-col("n_rows"), "name")).alias("standard_name"),
        count("*").alias("cluster_size"),
    )
    return salted_join(members, clusters, ["cluster"], spread_by=["name"]).drop(
        "cluster"
    )


def _extract_digits(folded_col: str) -> Column:
    return regexp_replace(folded_col, "[A-Z]+", "")
