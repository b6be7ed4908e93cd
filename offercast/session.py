"""Spark session setup, library configuration and concurrent job execution."""

import sys
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cache
from threading import Lock
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


@dataclass(frozen=True)
class Setting:
    """An integer option that is set like any other Spark config, for example with `--conf`."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Inputs estimated below this size skip the extra passes that only pay off on large data.
SMALL_INPUT_BYTES = Setting("spark.offercast.smallInputBytes", 4 << 20)
# Maximum rows per key in one task; skewed keys above this limit are split across tasks.
ROWS_PER_KEY = Setting("spark.offercast.rowsPerKey", 100_000)
# Maximum rows per output Parquet file.
ROWS_PER_FILE = Setting("spark.offercast.rowsPerFile", 1_000_000)
# Maximum rows in a broadcast lookup table, such as per-group medians; larger tables are shuffled.
BROADCAST_ROWS = Setting("spark.offercast.broadcastRows", 200_000)
# Chunk size in bytes for decoding large CSV files.
CSV_PART_BYTES = Setting("spark.offercast.csvPartBytes", 2 << 20)
# Labelled rows used to fit a tree, forest or boosted model. Larger inputs are hash-sampled to about this size.
# Feature selection, binning, scoring and metrics always use all rows.
TREE_FIT_ROWS = Setting("spark.offercast.treeFitRows", 100_000)
# Quantile bins per numeric column; their boundaries are the candidate tree splits.
TREE_BINS = Setting("spark.offercast.treeBins", 32)
# Maximum number of independent Spark jobs, such as per-fold fits, to run concurrently.
CONCURRENT_JOBS = Setting("spark.offercast.concurrentJobs", 12)

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed partitions even between two joins that share a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Boosting under a leaf limit writes a checkpoint for every tree.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A run builds hundreds of similar query plans. These three settings reduce the per-plan overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, options: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. `master` defaults to the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName("offercast").config(
        map=_SESSION_DEFAULTS | (options or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], T]], max_workers: int = sys.maxsize
) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in submission order.

    After a failure, pending jobs are cancelled.
    """
    pool = ThreadPoolExecutor(min(CONCURRENT_JOBS.get(spark), max_workers))
    try:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_once(job: Callable[[], T]) -> Callable[[], T]:
    """Return a thread-safe wrapper that runs `job` on the first call and caches the result."""
    lock, cached_job = Lock(), cache(job)

    def wrapper() -> T:
        with lock:
            return cached_job()

    return wrapper


def register_module_by_value(func: Callable) -> None:
    """Register the function's module to be pickled by value, so it need not be installed on executors.

    That module must not import anything else from this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[func.__module__])
