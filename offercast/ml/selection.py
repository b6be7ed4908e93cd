"""ANOVA-based feature selection over encoded columns, for many training sets at once.

Each labelled row has a `part` number, such as its fold or month, and a training set is any union of
parts. The rows are aggregated once per part, and each set's columns are ranked from those aggregates.
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    desc_nulls_first,
    lit,
    row_number,
    sqrt,
    try_divide,
    when,
)

from offercast.ml.binning import BinnedRows
from offercast.ml.encoding import EncodedColumn, sort_encoded_columns
from offercast.ml.moments import (
    COLUMN_KEY,
    ColumnStatistics,
    compute_entry_moments,
    merge_moments,
)
from offercast.schemas import LABEL, FeatureSpec
from offercast.session import run_once
from offercast.sizing import (
    collect_summary,
    coalesce_if_small,
    materialize_summary,
    create_summary_df,
)

PART_COLUMN = "part"
MAX_FEATURES = 7

_MAX_PARTS = 2_000


class TrainingSet:
    """A subset of parts with its top-ranked columns. Ranking and scaling use only the rows in those parts."""

    def __init__(
        self,
        source: "LabelledRows",
        parts: frozenset[int],
        ranking: Sequence[EncodedColumn],
    ):
        self.source = source
        self.parts = parts
        self.ranking = tuple(ranking)
        self.labels = source.count_labels(parts)
        self.binned = run_once(
            lambda: BinnedRows(
                self.rows, self.ranking, source.scratch, source.fits_at_once
            )
        )

    @property
    def rows(self) -> DataFrame:
        return self.source.rows.filter(col(PART_COLUMN).isin(sorted(self.parts)))

    def columns(self, k: int) -> tuple[EncodedColumn, ...]:
        """Return up to `k` top-ranked columns, in encoding order."""
        return sort_encoded_columns(self.ranking[:k], self.source.spec)


@dataclass(frozen=True, eq=False)
class LabelledRows:
    """Rows with non-null features, a 0/1 label and a `part`. They are read repeatedly, so materialize them first.

    Intermediate data shared between fits is written to the `scratch` folder, which defaults to the shared folder.
    `fits_at_once` is the number of concurrent fits.
    """

    rows: DataFrame
    spec: FeatureSpec
    scratch: str | None = None
    fits_at_once: int = 1

    @classmethod
    def whole(cls, df: DataFrame, spec: FeatureSpec) -> "LabelledRows":
        """Create an instance with all rows assigned to part 0."""
        return cls(df.withColumn(PART_COLUMN, lit(0)), spec)

    @cached_property
    def _moments(self) -> DataFrame:
        """Moments per part and label, computed in a single pass and reused for counting and ranking."""
        return materialize_summary(
            compute_entry_moments(self.rows, self.spec, [PART_COLUMN, LABEL])
        )

    @cached_property
    def _counts(self) -> dict[int, Counter[int]]:
        # Every row has exactly one entry per feature, so counting one feature's entries gives the row count.
        entries_df = coalesce_if_small(self._moments).filter(col("feature_no") == 0)
        aggs = [
            F.sum(when(col(LABEL) == label, col("moments.entries")).otherwise(0))
            for label in (0, 1)
        ]
        counts = collect_summary(
            entries_df.groupBy(PART_COLUMN).agg(*aggs), "parts", _MAX_PARTS
        )
        return {part: Counter({0: n_neg, 1: n_pos}) for part, n_neg, n_pos in counts}

    @property
    def parts(self) -> list[int]:
        return sorted(self._counts)

    def count_labels(self, parts: Iterable[int]) -> Counter[int]:
        """Return the row count for each label present in the given parts."""
        return sum(
            (self._counts[part] for part in parts if part in self._counts), Counter()
        )

    def training_sets(
        self, part_sets: Sequence[Iterable[int]], max_features: int
    ) -> list[TrainingSet]:
        """Build a training set for each set of parts, collecting only its top `max_features` columns."""
        part_sets = [frozenset(parts) for parts in part_sets]
        rank = row_number().over(
            Window.partitionBy("set_no").orderBy(*feature_ranking_order())
        )
        ranked_df = (
            self.anova(part_sets).filter(~col("constant")).withColumn("place", rank)
        )
        rankings = [[] for _ in part_sets]
        for row in sorted(
            ranked_df.filter(col("place") <= max_features).collect(),
            key=lambda row: row.place,
        ):
            scaling = (row.mean, row.deviation) if row.category is None else ()
            rankings[row.set_no].append(
                EncodedColumn(row.feature, row.category, *scaling)
            )
        return [
            TrainingSet(self, parts, ranking)
            for parts, ranking in zip(part_sets, rankings, strict=True)
        ]

    def anova(self, part_sets: Sequence[Iterable[int]]) -> DataFrame:
        """Compute `f_value`, `mean`, `deviation` and `constant` per set of parts (`set_no`) and encoded column.

        `f_value` is the one-way ANOVA F-statistic against the label. It is null for a column that is constant
        within each class, and for all columns of a set with a single class or fewer than three rows.
        """
        membership_rows = []
        for set_no, parts in enumerate(part_sets):
            label_counts = self.count_labels(parts)
            membership_rows += [
                (part, set_no, label_counts[0], label_counts[1]) for part in parts
            ]
        schema = f"{PART_COLUMN} int, set_no int, zeros double, ones double"
        membership_df = broadcast(
            create_summary_df(self.rows.sparkSession, membership_rows, schema)
        )

        keys = ["set_no", "zeros", "ones"]
        moments_df = merge_moments(
            coalesce_if_small(self._moments).join(membership_df, PART_COLUMN),
            [*keys, LABEL],
        )
        column_stats_df = moments_df.groupBy(*keys, *COLUMN_KEY).agg(
            F.max(when(col(LABEL) == 0, col("moments"))).alias("of_zeros"),
            F.max(when(col(LABEL) == 1, col("moments"))).alias("of_ones"),
            F.sum("moments.entries").alias("entries"),
            (F.min("moments.low") == F.max("moments.high")).alias("one_value"),
        )
        return column_stats_df.select("set_no", *COLUMN_KEY, *_anova_columns())


def feature_ranking_order() -> list[Column]:
    """Return the sort order for ranking columns. It uses F because the p-value is 0 for all strong predictors.

    A column that separates the classes perfectly ranks first, and ties go to the later column.
    """
    return [desc_nulls_first("f_value"), desc("feature_no"), desc("category")]


def select_columns(
    df: DataFrame, spec: FeatureSpec, k: int = MAX_FEATURES
) -> TrainingSet:
    """Build a single training set from all rows of `df`, selecting its top `k` columns."""
    return LabelledRows.whole(df, spec).training_sets([{0}], k)[0]


def _anova_columns() -> list[Column]:
    n_neg, n_pos = col("zeros"), col("ones")
    n_total = n_neg + n_pos
    neg_stats = ColumnStatistics(col("of_zeros"), n_neg)
    pos_stats = ColumnStatistics(col("of_ones"), n_pos)
    ss_between = try_divide(
        (pos_stats.total * n_neg - neg_stats.total * n_pos) ** 2,
        n_neg * n_pos * n_total,
    )
    ss_within = neg_stats.squares + pos_stats.squares
    return [
        when(n_total > 2, try_divide(ss_between * (n_total - 2), ss_within)).alias(
            "f_value"
        ),
        ((neg_stats.total + pos_stats.total) / n_total).alias("mean"),
        sqrt((ss_within + coalesce(ss_between, lit(0.0))) / n_total).alias("deviation"),
        (col("one_value") & (col("entries") == n_total)).alias("constant"),
    ]
