"""Parquet catalog tables that are fully overwritten on each run."""

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from offercast.sources.folders import new_temp_path, parquet_writer


@dataclass(frozen=True)
class Warehouse:
    """External tables registered in the catalog as `namespace.prefix_name` and stored under `folder`.

    Each table has an explicit location, so files from an earlier session can be read and overwritten
    even if the table is no longer in the catalog.
    """

    spark: SparkSession
    folder: str
    namespace: str = "offercast"
    prefix: str = "offers"

    def __post_init__(self) -> None:
        _require_identifier(self.namespace)
        _require_identifier(self.prefix)

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared directory with a unique table prefix."""
        return cls(
            spark, new_temp_path(spark, "tables"), prefix=f"run{uuid.uuid4().hex[:12]}"
        )

    def table_name(self, name: str) -> str:
        _require_identifier(name)
        return f"{self.namespace}.{self.prefix}_{name}"

    def location(self, name: str) -> str:
        return f"{self.folder}/{self.table_name(name).replace('.', '/')}"

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the saved table."""
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self.namespace}")
        parquet_writer(df).saveAsTable(
            self.table_name(name), mode="overwrite", path=self.location(name)
        )
        return self.spark.table(self.table_name(name))

    def read(self, name: str) -> DataFrame:
        if self.spark.catalog.tableExists(self.table_name(name)):
            return self.spark.table(self.table_name(name))
        return self.spark.read.parquet(self.location(name))

    def drop(self, name: str) -> None:
        """Drop and purge the table if it exists.

        This deletes data files only for managed tables. Files under `folder` remain until the next overwrite.
        """
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table_name(name)} PURGE")


def read_table_or_query(spark: SparkSession, source: str) -> DataFrame:
    """Return a DataFrame for `source`, which is either a catalog table name or a SQL query."""
    return (
        spark.table(source)
        if re.fullmatch(r"(?:[\w.]|`[^`]*`)+", source)
        else spark.sql(source)
    )


def _require_identifier(name: str) -> None:
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(f"{name!r} cannot be part of a table name")
