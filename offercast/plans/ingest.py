"""Load the five source tables from files."""

import logging
from collections.abc import Mapping
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, when
from pyspark.sql.types import StructField, StructType

from offercast.functions.conditions import count_true
from offercast.operators.cleaning import scrub_text
from offercast.operators.combining import union_tables
from offercast.schemas import SOURCE_SCHEMAS
from offercast.session import run_concurrently
from offercast.sizing import prepare_lookup_table, create_summary_df
from offercast.sources.csv_files import read_csv
from offercast.sources.deliveries import (
    decode,
    decode_in_place,
    read_workbooks,
    typed_blocks,
)
from offercast.sources.extracts import extract_parts
from offercast.sources.folders import stage, staged, temporary_folder
from offercast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REPORT_TABLE = "ingest_report"

# Maps column names to file headers where they differ. None marks a column that is missing from the extracts.
Headers = Mapping[str, str | None]


def ingest_deliveries(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the five source tables with cleaned records from a DataFrame of delivered files.

    Each file is loaded or rejected in full, and a bad file does not block the others. Each cell is decoded and cast
    once. Returns the stored `file_report`.
    """
    with staged(
        _typed_with_target(decode(files, SOURCE_SCHEMAS)), partition_by="target"
    ) as blocks:
        return _load(blocks, blocks.filter(col("block") == 0), warehouse)


def ingest_stored_extracts(
    files: DataFrame, blocks: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Ingest very large CSV files with custom headers, given in the format expected by `extract_parts`.

    Like `ingest_deliveries`, but each file is processed across all tasks. Any error still rejects the whole file.
    """
    with temporary_folder(warehouse.spark, "ingest") as folder:
        parts = extract_parts(files, blocks, folder)
        decoded = stage(
            _typed_with_target(decode_in_place(parts, SOURCE_SCHEMAS)),
            folder,
            partition_by="target",
        )
        file_errors = decoded.groupBy("file_id").agg(F.min("reason").alias("fault"))
        reason = when(col("file_id").isNull(), "the file is empty").otherwise(
            col("fault")
        )
        status = when(reason.isNull(), "loaded").otherwise("unreadable")
        file_statuses = files.join(
            file_errors, col("extract_id") == col("file_id"), "left"
        ).select(
            col("extract_id").alias("file_id"),
            "source_table",
            status.alias("status"),
            reason.alias("reason"),
        )
        rejected_ids = prepare_lookup_table(file_errors.dropna().select("file_id"))
        return _load(
            decoded.join(rejected_ids, "file_id", "left_anti"), file_statuses, warehouse
        )


def get_source_records(blocks: DataFrame, source: str) -> DataFrame:
    """Return one source's cleaned records from `typed_blocks` output, with `file_id` and `scrubbed_cells`."""
    return scrub_text(
        blocks.select("file_id", inline(source)), count_as="scrubbed_cells"
    )


def file_report(
    file_statuses: DataFrame, source_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Report each file's `status` and `reason`, with row and cell counts from each `get_source_records` result."""
    per_row = union_tables(
        _cell_counts(records, source) for source, records in source_dfs.items()
    )
    per_file = per_row.groupBy("file_id").agg(
        count("*").alias("row_count"),
        F.sum("null_cells").alias("null_cells"),
        F.sum("scrubbed_cells").alias("scrubbed_cells"),
    )
    files = file_statuses.select("file_id", "source_table", "status", "reason")
    return files.join(per_file, "file_id", "left").fillna(0, per_file.columns[1:])


def ingest_paths(
    paths: Mapping[str, str],
    warehouse: Warehouse,
    skip_bad_sources: bool = False,
    headers: Headers | None = None,
) -> DataFrame:
    """Overwrite each source table with cleaned records from its path, which must end in .csv or .xlsx.

    Intended for a few large extracts. An unreadable source fails the job; with `skip_bad_sources`
    it is reported instead, and its table is left unchanged. Returns the stored report, one row per source.
    """
    spark = warehouse.spark

    def load_source(source: str, path: str) -> tuple:
        with temporary_folder(spark, "ingest") as folder:
            try:
                # Read the source in full first, so a mid-read failure cannot leave its table empty.
                records = scrub_text(
                    _read_source(spark, source, path, headers or {}, folder)
                )
            except (ValueError, PySparkException, Py4JJavaError) as error:
                if not skip_bad_sources:
                    raise
                log.warning("%s was not loaded from %s: %s", source, path, error)
                return source, path, "unreadable", str(error), 0
            return (
                source,
                path,
                "loaded",
                None,
                warehouse.replace(source, records).count(),
            )

    results = run_concurrently(
        spark, [partial(load_source, source, path) for source, path in paths.items()]
    )
    schema = "source_table string, path string, status string, reason string, row_count bigint"
    return warehouse.replace(REPORT_TABLE, create_summary_df(spark, results, schema))


def _typed_with_target(blocks: DataFrame) -> DataFrame:
    target = when(col("status") == "loaded", col("source_table")).otherwise("rejected")
    return typed_blocks(blocks, SOURCE_SCHEMAS).withColumn("target", target)


def _load(
    blocks: DataFrame, file_statuses: DataFrame, warehouse: Warehouse
) -> DataFrame:
    source_dfs = {
        name: get_source_records(blocks.filter(col("target") == name), name)
        for name in SOURCE_SCHEMAS
    }
    tables = {REPORT_TABLE: file_report(file_statuses, source_dfs)}
    tables |= {
        name: records.select(*SOURCE_SCHEMAS[name].names)
        for name, records in source_dfs.items()
    }
    return run_concurrently(
        warehouse.spark,
        [partial(warehouse.replace, *table) for table in tables.items()],
    )[0]


def _read_source(
    spark: SparkSession, source: str, path: str, headers: Headers, folder: str
) -> DataFrame:
    if source not in SOURCE_SCHEMAS:
        raise ValueError(
            f"{source!r} is not one of the sources {', '.join(SOURCE_SCHEMAS)}"
        )
    if not path.endswith((".csv", ".xlsx")):
        raise ValueError(f"{path} ends in neither .csv nor .xlsx")
    schema = SOURCE_SCHEMAS[source]
    header_map = {
        name: header
        for name in schema.names
        if (header := headers.get(name, name)) is not None
    }
    file_schema = StructType(
        [
            StructField(header, schema[name].dataType)
            for name, header in header_map.items()
        ]
    )
    if path.endswith(".csv"):
        return read_csv(spark, path, file_schema, folder).toDF(*header_map).to(schema)
    return stage(
        read_workbooks(spark, path, file_schema).toDF(*header_map).to(schema), folder
    )


def _cell_counts(records: DataFrame, source: str) -> DataFrame:
    null_cells = count_true(col(name).isNull() for name in SOURCE_SCHEMAS[source].names)
    return records.select("file_id", null_cells.alias("null_cells"), "scrubbed_cells")
