"""Jobs that track products, prices and prescription statuses across editions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rxlists.operators.lists import licences, prescriptions, prices
from rxlists.sources.scratch import materialize, new_scratch_path
from rxlists.sources.store import Store, StoredTable, open_store
from rxlists.sources.tables import is_file_modified_since, read_table, list_table_files

PRODUCT_MASTER = StoredTable(
    "product_master",
    """site_id bigint, barkod string, urun_adi string, etkin_madde string, atc_kodu string,
    ruhsat_sahibi_firma string, ruhsat_no string, ruhsat_tarihi string, row_idx bigint,
    first_seen timestamp_ntz, last_seen timestamp_ntz, is_listed boolean""",
    split_by="site_id div 10000",
    key=("site_id", "barkod"),
)
LICENCE_SITES = StoredTable(
    "licence_sites",
    "site_id bigint, latest_at timestamp_ntz",
    split_by=PRODUCT_MASTER.split_by,
    key=("site_id",),
)
MERGED_FILES = StoredTable(
    "merged_files", "path string, size bigint, file_time bigint", "0"
)


def load_licence_rows(
    store: Store, licence_rows: DataFrame, completed_files: DataFrame | None = None
) -> None:
    """Upsert new, late-arriving or duplicate licence rows into the product master in one commit.

    Only the products of the sites in ``licence_rows`` are read and written.
    """
    batch_sites = materialize(licences.get_latest_publication_by_site(licence_rows))
    site_ids = batch_sites.select("site_id")
    sites = licences.merge_sites(store.read(LICENCE_SITES, near=site_ids), batch_sites)
    master = licences.merge_products(
        store.read(PRODUCT_MASTER, near=site_ids), licence_rows, sites
    )
    changes = {PRODUCT_MASTER: master, LICENCE_SITES: sites}
    store.commit(
        changes
        if completed_files is None
        else changes | {MERGED_FILES: completed_files}
    )


def product_master_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_loads: int = 2
) -> DataFrame:
    """Upsert licence editions into the persistent product master and flag delisted products.

    The store tracks merged files, and each run starts at the oldest unmerged file, so late-arriving
    rows are included and a rerun merges nothing. The publication time range is split into
    ``n_loads`` equal intervals, each committed separately to limit the work lost on failure.
    """
    store = open_store(spark, out_dir or new_scratch_path(spark), "products")
    input_files = list_table_files(spark, data_dir, "licence_rows")
    new_files = input_files.join(
        store.read(MERGED_FILES), MERGED_FILES.columns, "left_anti"
    )
    min_file_time = new_files.agg(F.min("file_time")).first()[0]
    pending_rows = read_table(spark, data_dir, "licence_rows").filter(
        is_file_modified_since(min_file_time)
    )
    published_at = col("published_at")
    start_time, end_time = pending_rows.agg(
        F.min(published_at), F.max(published_at)
    ).first()
    if start_time is not None:
        for batch_number in range(1, n_loads):
            cutoff = start_time + (end_time - start_time) * batch_number / n_loads
            is_in_batch = published_at <= lit(str(cutoff)).cast("timestamp_ntz")
            load_licence_rows(store, pending_rows.filter(is_in_batch))
            pending_rows = pending_rows.filter(~is_in_batch)
        load_licence_rows(store, pending_rows, completed_files=new_files)
    return store.read(PRODUCT_MASTER).drop("row_idx")


def barcode_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate barcodes within an edition and the columns in which their rows differ."""
    return licences.find_conflicts(read_table(spark, data_dir, "licence_rows"))


def licence_edition_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products added, removed or changed in each new edition of the licence list."""
    return licences.diff_editions(read_table(spark, data_dir, "licence_rows"))


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 product history with validity intervals from full licence editions."""
    return licences.build_product_history(read_table(spark, data_dir, "licence_rows"))


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into families across barcode and licence number changes."""
    return licences.group_identities(read_table(spark, data_dir, "licence_rows"))


def near_duplicate_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find licence editions that list nearly the same products: mirror sites and minor reissues."""
    return licences.find_similar_editions(read_table(spark, data_dir, "licence_rows"))


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each drug's price changes between editions."""
    return prices.find_price_changes(read_table(spark, data_dir, "price_rows"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag single-edition price spikes (e.g. a missing decimal separator) and suggest a fix."""
    return prices.find_outliers(read_table(spark, data_dir, "price_rows"))


def prescription_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track products as they move between the active and passive e-prescription lists."""
    return prescriptions.find_status_changes(
        read_table(spark, data_dir, "prescription_rows")
    )
