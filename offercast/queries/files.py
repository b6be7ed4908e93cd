"""Queries for file ingestion, text cleaning and table export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import StringType

from offercast.operators import cleaning
from offercast.plans import untyped_ingest
from offercast.plans.ingest import ingest_deliveries, ingest_stored_extracts
from offercast.queries.portfolio import Portfolio
from offercast.schemas import SOURCE_SCHEMAS, columns_of_type
from offercast.sources.csv_files import read_export, write_csv
from offercast.sources.deliveries import decode, infer_column_types, scan_source_files
from offercast.sources.warehouse import Warehouse

_SNAPSHOTS = "customer_snapshots"


def ingest_sources(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest the landing files into the five source tables and return the status of each file."""
    files_df = Portfolio(spark, data_dir)["landing_files"]
    warehouse = warehouse or Warehouse.fresh(spark)
    return ingest_deliveries(files_df, warehouse).drop("reason")


def ingest_large_extracts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest very large CSV extracts, splitting each across tasks, and return the status of each extract."""
    portfolio = Portfolio(spark, data_dir)
    warehouse = warehouse or Warehouse.fresh(spark)
    report_df = ingest_stored_extracts(
        portfolio["extract_files"], portfolio["extract_blocks"], warehouse
    )
    return report_df.withColumnRenamed("file_id", "extract_id").drop("reason")


def ingest_without_schema(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest all columns of the landing files using schema inference and return a summary of each column."""
    files_df = Portfolio(spark, data_dir)["landing_files"]
    return untyped_ingest.ingest_without_schema(
        files_df, warehouse or Warehouse.fresh(spark)
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, uncleaned records from all readable customer snapshot CSV files."""
    return scan_source_files(
        _read_landing_files(spark, data_dir, ".csv"),
        _SNAPSHOTS,
        SOURCE_SCHEMAS[_SNAPSHOTS],
    )


def workbook_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, uncleaned records from the first sheet of each readable customer snapshot workbook."""
    return scan_source_files(
        _read_landing_files(spark, data_dir, ".xlsx"),
        _SNAPSHOTS,
        SOURCE_SCHEMAS[_SNAPSHOTS],
    )


def infer_csv_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count CSV files by column and inferred type. Multiple types for a column indicate a schema conflict."""
    column_types_df = infer_column_types(
        decode(_read_landing_files(spark, data_dir, ".csv"), SOURCE_SCHEMAS)
    )
    return column_types_df.groupBy("source_table", "column_name", "inferred_type").agg(
        count("*").alias("file_count"), F.sum("missing_cells").alias("missing_cells")
    )


def scrub_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove commas and line feeds, which break delimited formats, from snapshot string columns."""
    return cleaning.scrub_text(_read_snapshot_text(spark, data_dir))


def repair_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair mojibake (UTF-8 decoded as Latin-1) in snapshot string columns."""
    return cleaning.repair_text(
        _read_snapshot_text(spark, data_dir), count_as="repaired_cells"
    )


def csv_export(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Export all snapshots to CSV and read the export back."""
    warehouse = warehouse or Warehouse.fresh(spark)
    snapshots_df = Portfolio(spark, data_dir)[_SNAPSHOTS]
    path = f"{warehouse.location('exports')}/{_SNAPSHOTS}"
    write_csv(snapshots_df, path)
    return read_export(spark, path, snapshots_df.schema)


def _read_landing_files(
    spark: SparkSession, data_dir: str, extension: str
) -> DataFrame:
    return Portfolio(spark, data_dir)["landing_files"].filter(
        col("file_name").endswith(extension)
    )


def _read_snapshot_text(spark: SparkSession, data_dir: str) -> DataFrame:
    text_columns = columns_of_type(SOURCE_SCHEMAS[_SNAPSHOTS], StringType)
    return Portfolio(spark, data_dir)[_SNAPSHOTS].select("snapshot_id", *text_columns)
