"""Market analysis jobs, most of which join multiple lists."""

from pyspark.sql import DataFrame, SparkSession

from rxlists.operators.lists import (
    alignment,
    drug_classes,
    equivalents,
    licences,
    market,
    names,
    prescriptions,
    prices,
    substances,
)
from rxlists.operators.lists.editions import filter_latest_edition
from rxlists.sources.scratch import materialize
from rxlists.sources.tables import read_table, read_tables


def list_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site's current licence list with its active e-prescription list."""
    tables = read_tables(spark, data_dir, "licence_rows", "prescription_rows")
    return prescriptions.reconcile_lists(*tables)


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each licensed product with the prescription status and price as of its edition."""
    tables = read_tables(
        spark, data_dir, "licence_rows", "prescription_rows", "price_rows"
    )
    return prescriptions.build_catalog(*tables)


def equivalent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group current products by substances, strength and form, and find the cheapest per unit."""
    licence_rows, *other_tables = read_tables(
        spark, data_dir, "licence_rows", "prescription_rows", "price_rows"
    )
    latest_licences = materialize(filter_latest_edition(licence_rows))
    catalog = prescriptions.build_catalog(latest_licences, *other_tables, "etkin_madde")
    return equivalents.group_equivalents(catalog)


def price_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match price-list names, which have no barcode, to licensed products."""
    return names.match_price_names(
        *read_tables(spark, data_dir, "price_rows", "licence_rows")
    )


def company_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster company name variants across all lists and choose a canonical name per cluster."""
    tables = read_tables(
        spark, data_dir, "licence_rows", "price_rows", "prescription_rows"
    )
    return names.cluster_companies(*tables)


def licence_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List products whose licence was transferred to another company, ignoring spelling changes."""
    companies = materialize(company_name_clusters(spark, data_dir))
    return licences.find_transfers(
        read_table(spark, data_dir, "licence_rows"), companies
    )


def atc_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count licensed products, holders and sites at every level of the ATC hierarchy."""
    return market.count_by_drug_class(read_table(spark, data_dir, "licence_rows"))


def atc_group_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on names and predict the main ATC group where the code is missing."""
    return drug_classes.predict_main_groups(read_table(spark, data_dir, "licence_rows"))


def substance_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize licence holders per substance to identify single-supplier substances."""
    return market.rank_suppliers(read_table(spark, data_dir, "licence_rows"))


def foreign_substance_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find which substances supplied from abroad are already licensed or listed locally."""
    tables = read_tables(spark, data_dir, "substance_lines", "licence_rows")
    return substances.measure_coverage(*tables)


def substance_name_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match foreign substance names to local ones across languages, spellings and salt forms."""
    return alignment.match_substance_names(
        *read_tables(spark, data_dir, "substance_lines", "licence_rows")
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price quantiles for each publication month."""
    return prices.estimate_monthly_quantiles(read_table(spark, data_dir, "price_rows"))
