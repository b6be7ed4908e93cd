"""Row-level cleaning transformations for DataFrames."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, DoubleType, StringType

from offercast.functions.conditions import count_true
from offercast.functions.numbers import finite
from offercast.functions.text import repair_encoding, scrub
from offercast.schemas import FeatureSpec, columns_of_type, require_columns


def null_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column."""
    return _transform_columns_of_type(df, DoubleType, finite)


def scrub_text(df: DataFrame, count_as: str | None = None) -> DataFrame:
    """Scrub commas and line feeds in every string column; `count_as` names a per-row count of changed values."""
    return _transform_columns_of_type(df, StringType, scrub, count_as)


def repair_text(df: DataFrame, count_as: str | None = None) -> DataFrame:
    """Repair misdecoded UTF-8 in every string column; `count_as` names a per-row count of changed values."""
    return _transform_columns_of_type(df, StringType, repair_encoding, count_as)


def conform_features(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Cast features to the types that models expect: finite doubles and strings with repaired encoding.

    Training and scoring both use this function, so category values are consistent between them.
    """
    require_columns(df, spec.features)
    numeric_columns = {name: finite(col(name).cast("double")) for name in spec.numeric}
    categorical_columns = {
        name: repair_encoding(col(name).cast("string")) for name in spec.categorical
    }
    return df.withColumns(numeric_columns | categorical_columns)


def _transform_columns_of_type(
    df: DataFrame,
    data_type: type[DataType],
    transform: Callable[[Column], Column],
    count_as: str | None = None,
) -> DataFrame:
    columns = {
        name: transform(col(name)) for name in columns_of_type(df.schema, data_type)
    }
    if count_as:
        columns[count_as] = count_true(
            transformed != col(name) for name, transformed in columns.items()
        )
    return df.withColumns(columns)
