"""Standardization of numeric features and one-hot encoding of categorical features."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_insert,
    array_position,
    array_repeat,
    avg,
    col,
    concat,
    concat_ws,
    lit,
    var_pop,
    when,
)

from offercast.functions.literals import literal_array
from offercast.schemas import FeatureSpec
from offercast.sizing import collect_summary

# A dense row has an entry for every category, so this limits the width of a row.
MAX_DENSE_CATEGORIES = 100_000

Vocabularies = Mapping[str, Sequence[str]]
# Constants that replace the actual values of the given features in every row.
FeatureOverrides = Mapping[str, float | str]
NO_OVERRIDES: FeatureOverrides = MappingProxyType({})


@dataclass(frozen=True)
class EncodedColumn:
    """A numeric feature with its scaling parameters, or a one-hot indicator if `category` is set."""

    feature: str
    category: str | None = None
    center: float = 0.0
    spread: float = 1.0

    @property
    def name(self) -> str:
        return (
            self.feature if self.category is None else f"{self.feature}={self.category}"
        )

    def unscaled(self, overrides: FeatureOverrides = NO_OVERRIDES) -> Column:
        """Return the raw numeric value, or 1 for this category and 0 for all others, including unseen ones."""
        value = (
            lit(overrides[self.feature])
            if self.feature in overrides
            else col(self.feature)
        )
        return (
            value
            if self.category is None
            else value.eqNullSafe(self.category).cast("double")
        )

    def scaled(self, overrides: FeatureOverrides = NO_OVERRIDES) -> Column:
        if (self.center, self.spread) == (0.0, 1.0):
            return self.unscaled(overrides)
        return (self.unscaled(overrides) - self.center) / self.spread


def column_name() -> Column:
    """Return an expression that builds `EncodedColumn.name` from the `feature` and `category` columns."""
    return concat_ws("=", "feature", "category").alias("column_name")


def feature_array(columns: Sequence[EncodedColumn]) -> Column:
    return array(*(column.scaled() for column in columns)).cast("array<double>")


def sort_encoded_columns(
    columns: Sequence[EncodedColumn], spec: FeatureSpec
) -> tuple[EncodedColumn, ...]:
    """Sort numeric columns first, then each categorical feature's indicators in code point order."""
    return tuple(
        sorted(
            columns,
            key=lambda column: (spec.features.index(column.feature), column.category),
        )
    )


def fit_scaling(df: DataFrame, numeric_cols: Sequence[str]) -> list[EncodedColumn]:
    """Compute each column's mean and population standard deviation. Constant columns are scaled to exactly 0."""
    summaries = df.agg(
        *(array(avg(c), var_pop(c), F.min(c), F.max(c)) for c in numeric_cols)
    ).first()
    return [
        (
            EncodedColumn(name, None, mean, math.sqrt(variance))
            if min_value != max_value and variance
            else EncodedColumn(name, None, min_value or 0.0)
        )
        for name, (mean, variance, min_value, max_value) in zip(
            numeric_cols, summaries, strict=True
        )
    ]


def unpivot_categories(
    df: DataFrame, categorical_cols: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to (`feature`, `category`) rows, retaining the `keep` columns and dropping null categories."""
    return df.unpivot(list(keep), list(categorical_cols), "feature", "category").dropna(
        subset="category"
    )


def fit_vocabularies(df: DataFrame, categorical_cols: Sequence[str]) -> Vocabularies:
    """Collect the distinct values of each categorical feature, in code point order."""
    categories = collect_summary(
        unpivot_categories(df, categorical_cols).distinct(),
        "categories",
        MAX_DENSE_CATEGORIES,
    )
    return {
        name: sorted(value for feature, value in categories if feature == name)
        for name in categorical_cols
    }


def indicator_array(vocabularies: Vocabularies) -> Column:
    """One-hot encode each feature and concatenate the arrays. Unseen values encode to all zeros."""
    blocks = []
    for feature, values in vocabularies.items():
        position = array_position(literal_array(values, "string"), col(feature)).cast(
            "int"
        )
        one_hot = array_insert(array_repeat(lit(0), len(values) - 1), position, 1)
        blocks.append(
            when(position > 0, one_hot).otherwise(array_repeat(lit(0), len(values)))
        )
    return concat(*blocks)
