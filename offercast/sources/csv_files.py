"""Read CSV extracts of any size and write exports that round-trip losslessly."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    lit,
    nanvl,
    posexplode,
    transform,
    zeroifnull,
)
from pyspark.sql.types import DataType, DoubleType, StructType

from offercast.functions.cells import INFERRED_TYPES, narrowest_type
from offercast.schemas import columns_of_type
from offercast.session import ROWS_PER_FILE
from offercast.sizing import collect_summary
from offercast.sources.deliveries import typed_cells
from offercast.sources.extracts import decode_csv

# Quotes inside quoted fields are escaped by doubling, so backslashes are literal. An explicit line separator stops
# the reader from normalizing embedded line breaks.
_EXPORT_DIALECT = {
    "header": True,
    "escape": '"',
    "encoding": "UTF-8",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    tmp_dir: str | None = None,
) -> DataFrame:
    """Read all CSV files at a path or glob, raising an error that names the file if one is malformed.

    Each file's header is matched to `schema` by name. Without a schema, all columns are kept and their types are
    inferred from all values. Missing-value tokens become null. Decoded data is staged in `tmp_dir`, which defaults
    to the shared temporary folder.
    """
    blocks_df = decode_csv(spark, path, schema or StructType(), tmp_dir)
    explode_expr, typed_columns = typed_cells(schema or _infer_schema(blocks_df))
    return blocks_df.select(explode_expr).select(*typed_columns)


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` as CSV files with headers, overwriting the folder at `path`.

    Nulls, NaNs and empty strings become empty fields; `read_export` returns every other value unchanged.
    """
    double_columns = columns_of_type(df.schema, DoubleType)
    export_df = df.withColumns(
        {name: nanvl(_quoted_col(name), lit(None)) for name in double_columns}
    )
    # Cap the file size because each file is read back by a single task.
    writer = export_df.write.option(
        "maxRecordsPerFile", ROWS_PER_FILE.get(df.sparkSession)
    )
    writer.csv(path, mode="overwrite", emptyValue="", **_EXPORT_DIALECT)


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export written by `write_csv`. Only empty fields become null, so strings such as `NA` are preserved."""
    return spark.read.csv(
        path, schema, multiLine=True, mode="FAILFAST", **_EXPORT_DIALECT
    )


def _infer_schema(blocks_df: DataFrame) -> StructType:
    columns_df = blocks_df.select(
        "records", posexplode("columns").alias("place", "name", "cells")
    )
    widest_type = zeroifnull(F.max(array_max(transform("cells", narrowest_type))))
    stats = collect_summary(
        columns_df.groupBy("name").agg(F.min("place"), widest_type, F.sum("records")),
        "columns",
    )
    total_records = blocks_df.agg(F.sum("records")).first()[0]
    schema = StructType()
    for name, _, type_index, num_records in sorted(
        stats, key=lambda row: (row[1], row[0])
    ):
        # A column missing from some files contains nulls, which widen integers to doubles.
        schema.add(
            name,
            DataType.fromDDL(
                INFERRED_TYPES[max(type_index, num_records < total_records)]
            ),
        )
    return schema


def _quoted_col(name: str) -> Column:
    """Return a backtick-quoted column reference so that dots in `name` are treated literally."""
    return col("`" + name.replace("`", "``") + "`")
