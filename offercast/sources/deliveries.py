"""Bulk readers for delivered CSV files and XLSX workbooks.

A deliveries table has one row per file: `file_id`, `source_table`, `file_name` and `file_bytes`.
Each file has its own header and is accepted or rejected as a whole, which Spark's CSV reader does not support.
Spark also has no XLSX reader, so Python tasks decode the files into strings and Spark expressions parse the values.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    assert_true,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    get,
    inline,
    lit,
    map_from_arrays,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offercast.functions.cells import (
    INFERRED_TYPES,
    is_missing,
    narrowest_type,
    parse_cell,
)
from offercast.session import register_module_by_value
from offercast.sources.decoding import decode_files

register_module_by_value(decode_files)

_FILE_COLUMNS = ("file_id", "source_table", "file_name", "file_bytes")
_BLOCK_COLUMNS = """
    file_id bigint, source_table string, status string, reason string, block int, records bigint,
    names array<string>, cells array<array<string>>
"""


def read_deliveries(spark: SparkSession, path: str, source: str) -> DataFrame:
    """Read the files at a path or glob as a deliveries table for one source. `file_id` is a hash of the path."""
    files_df = spark.read.format("binaryFile").load(path)
    return files_df.select(
        xxhash64("path").alias("file_id"),
        lit(source).alias("source_table"),
        col("path").alias("file_name"),
        col("content").alias("file_bytes"),
    )


def decode(files_df: DataFrame, schemas: Mapping[str, StructType]) -> DataFrame:
    """Decode each file into record blocks based on its extension. `columns` maps header names to cell values.

    Every file produces at least block 0. Its `status` is `loaded`, `unsupported` (unknown extension or source)
    or `unreadable` (corrupt or missing a required column). `reason` explains any rejection.
    """
    return decode_in_place(
        _repartition_if_needed(files_df.select(*_FILE_COLUMNS)), schemas
    )


def decode_in_place(
    files_df: DataFrame, schemas: Mapping[str, StructType]
) -> DataFrame:
    """Decode files like `decode`, but without repartitioning.

    An optional `headers` column maps each `header` to its `column_name`. An optional `fault` column holds a known
    error that causes the file to be rejected.
    """
    block_schema = StructType.fromDDL(_BLOCK_COLUMNS)
    required_columns = {source: schema.names for source, schema in schemas.items()}
    decode_batches = partial(
        decode_files, required=required_columns, schema=to_arrow_schema(block_schema)
    )
    blocks_df = files_df.mapInArrow(decode_batches, block_schema)
    return blocks_df.withColumn("columns", map_from_arrays("names", "cells")).drop(
        "names", "cells"
    )


def typed_cells(schema: StructType) -> tuple[Column, list[Column]]:
    """Return an expression that explodes a block into rows, and the expressions that cast those rows to `schema`."""
    return inline(_text_records(schema)), _parse_values(col, schema)


def typed_blocks(df: DataFrame, schemas: Mapping[str, StructType]) -> DataFrame:
    """Replace each block's string cells with an array of typed records, in a column named after its source."""

    def parse_block(source: str, schema: StructType) -> Column:
        parsed = transform(
            _text_records(schema),
            lambda record: struct(*_parse_values(record.getField, schema)),
        )
        return when(col("source_table") == source, parsed)

    return df.withColumns(
        {source: parse_block(source, schema) for source, schema in schemas.items()}
    ).drop("columns")


def typed_cell_expressions(df: DataFrame, source: str, schema: StructType) -> DataFrame:
    """Explode a source's loaded blocks into one row per record, with `file_id` and the columns of `schema`."""
    explode_expr, typed_columns = typed_cells(schema)
    return (
        df.where(col("source_table") == source)
        .select("file_id", explode_expr)
        .select("file_id", *typed_columns)
    )


def scan_source_files(
    files_df: DataFrame, source: str, schema: StructType
) -> DataFrame:
    """Return the typed records of a source's readable files, each with its `file_id`."""
    blocks_df = decode(files_df.where(col("source_table") == source), {source: schema})
    return typed_cell_expressions(blocks_df, source, schema)


def read_workbooks(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the first sheet of every workbook at a path or glob. The query fails if any workbook is rejected."""
    blocks_df = decode(read_deliveries(spark, path, "workbooks"), {"workbooks": schema})
    error_message = concat(lit(f"cannot read a workbook at {path}: "), "reason")
    valid_df = blocks_df.where(
        assert_true(col("status") == "loaded", error_message).isNull()
    )
    return typed_cell_expressions(valid_df, "workbooks", schema).drop("file_id")


def infer_column_types(blocks_df: DataFrame) -> DataFrame:
    """Infer the narrowest type and count the missing values for each column of each file that has records."""
    columns_df = blocks_df.select(
        "file_id", "source_table", explode("columns").alias("column_name", "cells")
    )
    cells_df = columns_df.withColumn("cell", explode("cells"))
    return cells_df.groupBy("file_id", "source_table", "column_name").agg(
        get(lit(list(INFERRED_TYPES)), F.max(narrowest_type(col("cell")))).alias(
            "inferred_type"
        ),
        count_if(is_missing(col("cell"))).alias("missing_cells"),
    )


def _text_records(schema: StructType) -> Column:
    columns = (coalesce(col("columns")[name], array()) for name in schema.names)
    return arrays_zip(*(column.alias(f"cell{i}") for i, column in enumerate(columns)))


def _parse_values(
    get_cell: Callable[[str], Column], schema: StructType
) -> list[Column]:
    return [
        parse_cell(get_cell(f"cell{i}"), field.dataType).alias(field.name)
        for i, field in enumerate(schema)
    ]


def _repartition_if_needed(files_df: DataFrame) -> DataFrame:
    """Repartition the deliveries only if the scan could leave cores idle. Tables with many files need no shuffle.

    The partition count alone is not a reliable check: a Parquet file with one row group is read by a single task.
    """
    num_cores = files_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = files_df.rdd.getNumPartitions()
    if num_partitions >= num_cores and len(files_df.inputFiles()) >= num_cores:
        return files_df
    return files_df.repartition(max(num_cores, num_partitions), "file_id")
