"""Compare the catalog with the five standard lists and build rows for new sites."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    inline,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from rxlists.standard_lists import RAW_NAMES, build_standard_lists


def build_expected_lists(catalog: DataFrame) -> DataFrame:
    """Return one row per site and standard list, with the lowest matching ``source_id``, if any.

    ``default_url`` is the list's standard path under the base URL of the site's lowest source ID.
    ``page_url`` is the matching source's URL, or ``default_url`` if no source matches.
    """
    source = struct("source_id", concat("base_url", "page_path").alias("page_url"))
    tracked_sources = [
        F.min(when(col("source_name") == name, source)) for name in RAW_NAMES
    ]
    sites = catalog.groupBy("site_id").agg(
        min_by("base_url", "source_id").alias("base_url"),
        array(*tracked_sources).alias("tracked"),
    )
    return sites.select("*", inline(build_standard_lists())).selectExpr(
        "site_id",
        "source_name",
        "ordinal",
        "raw_name",
        "tracked[ordinal].source_id AS source_id",
        "base_url || page_path AS default_url",
        "coalesce(tracked[ordinal].page_url, base_url || page_path) AS page_url",
    )


def build_new_site_rows(catalog: DataFrame, base_url: str) -> DataFrame:
    """Build the five catalog rows for a new site, with IDs after the highest in ``catalog``."""
    id_cols = ("source_id", "site_id")
    next_ids = catalog.agg(
        *[(zeroifnull(F.max(name)) + 1).alias(name) for name in id_cols]
    )
    rows = next_ids.select(
        "*", lit(base_url).alias("base_url"), inline(build_standard_lists())
    )
    return rows.withColumn("source_id", expr("source_id + ordinal")).select(
        catalog.columns
    )
