"""Quantile binning of training data for tree models."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    explode,
    floor,
    lit,
    percentile_approx,
    zeroifnull,
)

from offercast.functions.keys import hash_bucket
from offercast.functions.literals import literal_array
from offercast.ml.encoding import EncodedColumn
from offercast.operators.sampling import SEED
from offercast.schemas import LABEL
from offercast.session import TREE_BINS, TREE_FIT_ROWS
from offercast.sources.folders import stage

_QUANTILE_ACCURACY = 2_000
_SAMPLING_BUCKETS = 1 << 30
# Each training task sends statistics for every active node, and that overhead dominates on smaller partitions.
_MIN_ROWS_PER_TASK = 8_000


class BinnedRows:
    """Distinct binned rows and their counts, shared by all tree fits on one training set.

    Bin edges are computed from all rows. Inputs larger than `TREE_FIT_ROWS` are downsampled to about that size: each
    count is scaled and rounded up or down based on a hash, which preserves the proportion of heavily duplicated rows.
    `size` is the row count after sampling.

    `cuts` holds each column's upper bin edges. Bin indices start at 1 because MLlib only estimates the number of
    zero-valued rows, and misses them when a few heavily weighted rows dominate its sample.

    `parallelism` is the number of concurrent fits, including those on other folds.
    """

    def __init__(
        self,
        rows: DataFrame,
        columns: Sequence[EncodedColumn],
        scratch: str | None = None,
        parallelism: int = 1,
    ):
        self.bins = TREE_BINS.get(rows.sparkSession)
        self._fits_at_once = parallelism
        row_count, *quantiles = rows.agg(
            count("*"), *map(self._quantiles, columns)
        ).first()
        self.cuts = {
            column: sorted(set(edges))
            for column, edges in zip(columns, quantiles, strict=True)
        }

        bin_names = self.names(columns)
        values = {
            f"{name}_value": column.unscaled()
            for name, column in zip(bin_names, columns, strict=True)
        }
        # Make upper edges inclusive, so a value equal to an edge falls in the lower bin.
        splits = [
            [-math.inf, *np.nextafter(edges, math.inf).tolist(), math.inf]
            for edges in self.cuts.values()
        ]
        bucketizer = Bucketizer(
            splitsArray=splits, inputCols=list(values), outputCols=bin_names
        )
        bins = [(col(name) + 1).cast("int").alias(name) for name in bin_names]
        counts = (
            bucketizer.transform(rows.withColumns(values))
            .groupBy(LABEL, *bins)
            .agg(count("*").alias("weight"))
        )

        fraction = min(1.0, TREE_FIT_ROWS.get(rows.sparkSession) / row_count)
        jitter = (
            hash_bucket(LABEL, *bin_names, buckets=_SAMPLING_BUCKETS, seed=SEED)
            / _SAMPLING_BUCKETS
        )
        sampled = counts.withColumn(
            "weight", floor(col("weight") * fraction + jitter)
        ).filter(col("weight") > 0)
        self._counts = stage(sampled, scratch)
        self.size = (
            row_count
            if fraction == 1
            else self._counts.agg(zeroifnull(F.sum("weight"))).first()[0]
        )

    def names(self, columns: Sequence[EncodedColumn]) -> list[str]:
        """Return the bin column name for each encoded column."""
        return [f"bin{list(self.cuts).index(column)}" for column in columns]

    def most_combinations(self, columns: Sequence[EncodedColumn]) -> int:
        """Return an upper bound on the number of distinct bin combinations, which also bounds a tree's leaf count."""
        return max(
            1,
            min(self.size, math.prod(len(self.cuts[column]) + 1 for column in columns)),
        )

    def merged(self, columns: Sequence[EncodedColumn]) -> DataFrame:
        """Return one row per distinct label and `features` combination, with its row count as `weight`.

        Every tree level relaunches all tasks, so concurrent fits split the task budget of a single fit.
        """
        max_rows = min(self.size, 2 * self.most_combinations(columns))
        num_partitions = math.ceil(max_rows / _MIN_ROWS_PER_TASK / self._fits_at_once)
        return self._for_fitting(self._counts_of(columns), columns, num_partitions)

    def single(
        self, columns: Sequence[EncodedColumn], parallelism: int = 1
    ) -> DataFrame:
        """Explode the counts into individual rows with a `weight` of 1 for bootstrap sampling.

        The `parallelism` concurrent fits each read all rows and split the task budget of a single fit.
        """
        unit_weight = explode(array_repeat(lit(1), col("weight").cast("int")))
        rows = self._counts.select(
            LABEL, *self.names(columns), unit_weight.alias("weight")
        )
        return self._for_fitting(
            rows, columns, math.ceil(self.size / _MIN_ROWS_PER_TASK / parallelism)
        )

    def _counts_of(self, columns: Sequence[EncodedColumn]) -> DataFrame:
        if len(columns) == len(self.cuts):
            return self._counts
        return self._counts.groupBy(LABEL, *self.names(columns)).agg(
            F.sum("weight").alias("weight")
        )

    def _for_fitting(
        self, rows: DataFrame, columns: Sequence[EncodedColumn], num_partitions: int
    ) -> DataFrame:
        # Sampling and summation depend on row order, which must be deterministic across task retries.
        partitioned = rows.repartition(num_partitions).sortWithinPartitions(
            *rows.columns
        )
        return VectorAssembler(
            inputCols=self.names(columns), outputCol="features"
        ).transform(partitioned)

    def _quantiles(self, column: EncodedColumn) -> Column:
        if column.category is not None:
            return lit([0.5])
        probabilities = literal_array(
            (i / self.bins for i in range(1, self.bins)), "double"
        )
        return percentile_approx(column.feature, probabilities, _QUANTILE_ACCURACY)
