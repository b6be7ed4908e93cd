"""Ingest delivered files using schema inference, keeping all of their columns."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    get,
    greatest,
    lit,
    posexplode_outer,
    when,
    zeroifnull,
)
from pyspark.sql.types import DataType, DoubleType, StringType, StructField, StructType

from offercast.functions.cells import (
    INFERRED_TYPES,
    is_missing,
    narrowest_type,
    parse_cell,
)
from offercast.functions.text import scrub
from offercast.schemas import SOURCE_SCHEMAS
from offercast.session import run_concurrently
from offercast.sizing import collect_summary, create_summary_df
from offercast.sources.deliveries import decode, typed_cells
from offercast.sources.folders import staged
from offercast.sources.warehouse import Warehouse


def ingest_without_schema(files_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite each source table with all columns of its readable files, scrubbed and cast to inferred types.

    Columns absent from a file's header are null in its records. Unreadable files are recorded in the
    `rejected_files` table. Returns the `column_report` table.
    """
    spark = warehouse.spark
    with staged(
        decode(files_df, SOURCE_SCHEMAS), partition_by="source_table"
    ) as blocks_df:
        stats_df = describe_columns(blocks_df)
        columns = sorted(collect_summary(stats_df, "columns in the delivered files"))
        rejected_df = blocks_df.filter(col("status") != "loaded").select(
            "file_id", "source_table", "status", "reason"
        )
        tables = {
            "column_report": create_summary_df(spark, columns, stats_df.schema),
            "rejected_files": rejected_df,
        }
        for source, declared_schema in SOURCE_SCHEMAS.items():
            source_cols = [
                column for column in columns if column.source_table == source
            ]
            schema = StructType(
                [
                    StructField(c.column_name, DataType.fromDDL(c.inferred_type))
                    for c in source_cols
                ]
            )
            tables[source] = _parse_records(
                blocks_df.filter(col("source_table") == source),
                schema or declared_schema,
            )
        return run_concurrently(
            spark, [partial(warehouse.replace, *table) for table in tables.items()]
        )[0]


def describe_columns(blocks_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each source column in the decoded files, with cell counts."""
    columns_df = blocks_df.select(
        "source_table", "block", explode("columns").alias("column_name", "cells")
    )
    cell = col("cell")
    cells_df = columns_df.select("*", posexplode_outer("cells").alias("record", "cell"))
    stats_df = cells_df.groupBy("source_table", "column_name").agg(
        count_if((col("block") == 0) & (zeroifnull("record") == 0)).alias("file_count"),
        count_if(~is_missing(cell)).alias("present"),
        F.max(when(~is_missing(cell), narrowest_type(cell))).alias("widest"),
        count_if(scrub(cell) != cell).alias("scrubbed_cells"),
        zeroifnull(F.sum(F.abs(parse_cell(cell, DoubleType())))).alias("total"),
    )
    row_counts_df = blocks_df.groupBy("source_table").agg(
        F.sum("records").alias("row_count")
    )
    null_count = col("row_count") - col("present")
    # Integer columns that contain nulls are widened to double.
    inferred_type = get(
        lit(list(INFERRED_TYPES)), greatest("widest", (null_count > 0).cast("int"))
    )
    return stats_df.join(row_counts_df, "source_table").select(
        "source_table",
        "column_name",
        inferred_type.alias("inferred_type"),
        "file_count",
        "row_count",
        null_count.alias("null_cells"),
        "scrubbed_cells",
        when(inferred_type != "string", col("total")).alias("number_total"),
    )


def _parse_records(blocks_df: DataFrame, schema: StructType) -> DataFrame:
    cells, values = typed_cells(schema)
    scrubbed = [
        scrub(value) if f.dataType == StringType() else value
        for f, value in zip(schema, values, strict=True)
    ]
    return (
        blocks_df.select(cells)
        .select(*scrubbed)
        .toDF(*_deduplicate_column_names(schema.names))
    )


def _deduplicate_column_names(headers: Iterable[str]) -> list[str]:
    """Append underscores to empty or duplicate names. Comparison ignores case, as Spark's column resolution does."""
    names, seen = [], {""}
    for name in headers:
        while name.lower() in seen:
            name += "_"
        names.append(name)
        seen.add(name.lower())
    return names
