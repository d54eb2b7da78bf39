"""Schemas and I/O for input tables, each a Parquet file or folder ``<data_dir>/<name>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit, timestamp_micros, unix_micros

from rxlists.functions.binding import column
from rxlists.sources.files import Location
from rxlists.specs import DatasetSpec, specs_from_table

CELLS_TYPE = "array<struct<kind: string, text: string>>"

SCHEMAS = {
    "dataset_specs": """
        dataset string, ordinal int, raw_name string, sheet string, header_row int,
        output_name string, null_tokens array<string>,
        column_map array<struct<header: string, name: string, pinned: boolean>>""",
    "source_catalog": """
        source_id bigint, site_id bigint, source_name string, ordinal int, base_url string,
        page_path string, raw_name string""",
    "version_ledger": "source_id bigint, version string",
    "raw_snapshots": "source_id bigint, version string, file_id bigint",
    "page_captures": """
        capture_id bigint, run_id bigint, source_id bigint, observed_at timestamp_ntz,
        received_at timestamp_ntz, url string, html string""",
    "downloads": """
        download_id bigint, capture_id bigint, file_name string, file_id bigint,
        landed_at timestamp_ntz""",
    "workbooks": """
        file_id bigint, source_id bigint, raw_name string, modified_at timestamp_ntz,
        content binary""",
    "sheet_rows": f"""
        source_id bigint, fetched_at timestamp_ntz, sheet string, row_idx bigint,
        cells {CELLS_TYPE}""",
    "licence_rows": """
        site_id bigint, published_at timestamp_ntz, row_idx bigint, barkod string, urun_adi string,
        etkin_madde string, atc_kodu string, ruhsat_sahibi_firma string, ruhsat_no string,
        ruhsat_tarihi string""",
    "price_rows": """
        site_id bigint, published_at timestamp_ntz, row_idx bigint, ilac_adi string,
        firma_adi string, gercek_kaynak_fiyat string""",
    "prescription_rows": """
        site_id bigint, published_at timestamp_ntz, is_active boolean, row_idx bigint,
        urun_adi string, barkod string, atc_kodu string, atc_adi string, firma_adi string,
        recete_turu string""",
    "substance_lines": """
        site_id bigint, published_at timestamp_ntz, dataset string, line_no bigint, line string""",
}

_FILE_TIME_COLUMN = "_metadata.file_modification_time"

# State tables that don't exist before the first run.
_OPTIONAL_TABLES = ("version_ledger", "raw_snapshots")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. A missing ledger or snapshot table reads as empty."""
    path = f"{data_dir}/{name}.parquet"
    if name in _OPTIONAL_TABLES and not Location(spark, path).exists():
        return empty_table(spark, SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_specs(spark: SparkSession, data_dir: str) -> list[DatasetSpec]:
    """Read and validate the configured dataset specs."""
    return specs_from_table(read_table(spark, data_dir, "dataset_specs"))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, oldest files first."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def list_table_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """List the ``path``, ``size`` and ``file_time`` of a table's files without opening them."""
    files_df = spark.read.load(f"{data_dir}/{name}.parquet", format="binaryFile")
    return files_df.selectExpr(
        "path", "length AS size", "unix_micros(modificationTime) AS file_time"
    )


def file_time() -> Column:
    """Return the modification time of each row's source file, in epoch microseconds."""
    return unix_micros(_FILE_TIME_COLUMN).alias("file_time")


def is_file_modified_since(min_file_time: int | None) -> Column:
    """Build a filter that prunes files older than ``min_file_time``, or all files if ``None``."""
    return col(_FILE_TIME_COLUMN) >= timestamp_micros(lit(min_file_time).cast("bigint"))


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the entire Parquet table at ``path`` and read it back."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.select(*map(column, df.columns))


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can eliminate from any query plan."""
    return (
        spark.range(1)
        .select(inline(lit(None).cast(f"array<struct<{schema}>>")))
        .limit(0)
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a small scan so costly per-row work uses all cores. Large scans are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )
