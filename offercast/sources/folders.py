"""Directory utilities for Hadoop-compatible file systems, and temporary staging on the cluster's shared storage."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import SparkFiles
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from offercast.session import ROWS_PER_FILE, is_local_mode

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return [status.getPath().getName() for status in file_system.listStatus(path)]


def create_marker(spark: SparkSession, marker_path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    file_system, path = _resolve_hadoop_path(spark, marker_path)
    file_system.create(path, False).close()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, setting it on the SparkContext if needed.

    The directory must be configured except in local mode, where it defaults to the application's scratch
    directory, which Spark deletes on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = f"{SparkFiles.getRootDirectory()}/checkpoints"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique temporary path under the shared directory."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/offercast/{purpose}-{uuid.uuid4().hex}"
    )


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary directory on shared storage and delete it when the context exits."""
    temp_dir = new_temp_path(spark, purpose)
    file_system, path = _resolve_hadoop_path(spark, temp_dir)
    file_system.mkdirs(path)
    try:
        yield temp_dir
    finally:
        file_system.delete(path, True)


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer that caps the number of records per file.

    Spark splits scans by byte size, and duplicate rows compress to almost nothing. Without the cap, a large
    number of duplicates that a join had spread across tasks would be read back by a single task.
    """
    return df.write.format("parquet").option(
        "maxRecordsPerFile", ROWS_PER_FILE.get(df.sparkSession)
    )


def stage(
    df: DataFrame, within: str | None = None, partition_by: str | None = None
) -> DataFrame:
    """Materialize a DataFrame as Parquet for reuse across jobs, and return the staged copy.

    Files go under the temporary directory `within` if given, or else stay in the shared directory until the
    application exits. Unlike a cache, the copy survives executor loss, and each job reads only the columns it needs.
    """
    spark = df.sparkSession
    staging_dir = (
        f"{within}/{uuid.uuid4().hex}" if within else new_temp_path(spark, "stage")
    )
    parquet_writer(df).save(staging_dir, partitionBy=partition_by)
    if not within:
        file_system, path = _resolve_hadoop_path(spark, staging_dir)
        file_system.deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(staging_dir)


@contextmanager
def staged(df: DataFrame, partition_by: str | None = None) -> Iterator[DataFrame]:
    """Materialize a DataFrame with `stage` and delete the copy when the context exits."""
    with temporary_folder(df.sparkSession, "stage") as temp_dir:
        yield stage(df, temp_dir, partition_by)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
