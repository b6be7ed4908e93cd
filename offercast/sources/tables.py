"""Parquet tables that support versioned overwrites, upserts and partition overwrites."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from offercast.operators.combining import union_tables
from offercast.operators.panel import latest_per_key
from offercast.sources.folders import create_marker, list_names, parquet_writer, staged

COMPACTION_INTERVAL = 10


@dataclass(frozen=True)
class _VersionLog:
    """A single-writer commit log whose versions rotate through a fixed set of directories.

    A version is committed only once its marker file exists, so readers never see a partial write.
    """

    spark: SparkSession
    folder: str
    _kept_versions: ClassVar[int]

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        marker_names = list_names(self.spark, f"{self.folder}/versions")
        return max((int(name) for name in marker_names if name.isdigit()), default=0)

    def _load(self, version: int) -> DataFrame:
        return self.spark.read.parquet(self._location(version))

    def _commit(self, df: DataFrame) -> None:
        version = self.version() + 1
        parquet_writer(df).save(self._location(version), mode="overwrite")
        create_marker(self.spark, f"{self.folder}/versions/{version}")

    def _location(self, version: int) -> str:
        return f"{self.folder}/rows-{version % self._kept_versions}"


@dataclass(frozen=True)
class VersionedTable(_VersionLog):
    """A table that is overwritten atomically, so readers always see a complete version."""

    _kept_versions = 3

    def read(self) -> DataFrame | None:
        """Return the current rows, or None if nothing has been committed."""
        version = self.version()
        return self._load(version) if version else None

    def replace(self, df: DataFrame) -> None:
        """Commit `df` as the next version. It may be derived from the current version."""
        self._commit(df)


@dataclass(frozen=True)
class KeyedTable(_VersionLog):
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    Reads merge these deltas into the latest snapshot. Every `COMPACTION_INTERVAL` writes, the table is
    compacted into a new snapshot.
    """

    keys: Sequence[str]
    _kept_versions = 2 * COMPACTION_INTERVAL

    def read(self) -> DataFrame | None:
        """Return the current rows, or None if nothing has been committed."""
        if not (version := self.version()):
            return None
        base_version = version - (version - 1) % COMPACTION_INTERVAL
        if base_version == version:
            return self._load(base_version)
        deltas = union_tables(
            self._load(v).withColumn("_version", lit(v))
            for v in range(base_version + 1, version + 1)
        )
        return self._overlay(
            self._load(base_version),
            latest_per_key(deltas, self.keys, ["_version"]).drop("_version"),
        )

    def upsert(self, updates_df: DataFrame) -> None:
        """Insert or replace rows by key. `updates_df` must have at most one row per key."""
        if not (version := self.version()):
            self._commit(updates_df)
            return
        with staged(updates_df) as staged_df:
            if not staged_df.isEmpty():
                self._commit(
                    staged_df
                    if version % COMPACTION_INTERVAL
                    else self._overlay(self.read(), staged_df)
                )

    def _overlay(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return updates_df.unionByName(
            base_df.join(updates_df.select(*self.keys), list(self.keys), "left_anti")
        )


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table with Hive-style partitioning on `columns`."""

    spark: SparkSession
    folder: str
    columns: str | list[str]

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the whole table and return it."""
        return self._write(df, "static")

    def replace_partitions(self, df: DataFrame) -> DataFrame:
        """Overwrite only the partitions present in `df` and return the whole table."""
        return self._write(df, "dynamic")

    def read(self, schema: StructType) -> DataFrame:
        """Read the table. The schema is required because an empty table has no files to infer it from."""
        return self.spark.read.schema(schema).parquet(self.folder).select(*schema.names)

    def _write(self, df: DataFrame, overwrite_mode: str) -> DataFrame:
        writer = parquet_writer(df).option("partitionOverwriteMode", overwrite_mode)
        writer.save(self.folder, mode="overwrite", partitionBy=self.columns)
        return self.read(df.schema)
