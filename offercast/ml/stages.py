"""The library's feature preprocessing as a `pyspark.ml` stage, for use with any classifier."""

import json
from dataclasses import astuple

from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from offercast.ml.encoding import EncodedColumn, feature_array
from offercast.ml.selection import MAX_FEATURES, select_columns
from offercast.schemas import FeatureSpec


class FeaturePreprocessor(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Scales numeric features, encodes categoricals, drops constant columns and selects the top `k` by ANOVA F."""

    numeric = Param(
        Params._dummy(), "numeric", "the numeric features", TypeConverters.toListString
    )
    categorical = Param(
        Params._dummy(),
        "categorical",
        "the categorical features",
        TypeConverters.toListString,
    )
    k = Param(
        Params._dummy(),
        "k",
        "the number of encoded columns to keep",
        TypeConverters.toInt,
    )

    def __init__(self, spec: FeatureSpec | None = None, k: int = MAX_FEATURES):
        super().__init__()
        spec = spec or FeatureSpec()
        self._set(numeric=spec.numeric, categorical=spec.categorical, k=k)

    def _fit(self, dataset: DataFrame) -> "PreparedFeatures":
        numeric, categorical, k = map(
            self.getOrDefault, (self.numeric, self.categorical, self.k)
        )
        training = select_columns(
            dataset, FeatureSpec(tuple(numeric), tuple(categorical)), k
        )
        return PreparedFeatures(training.columns(k))


class PreparedFeatures(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Assembles the selected columns into a `features` vector column."""

    selected = Param(
        Params._dummy(),
        "selected",
        "the selected columns, as JSON",
        TypeConverters.toString,
    )

    def __init__(self, columns: tuple[EncodedColumn, ...] = ()):
        super().__init__()
        self._set(selected=json.dumps([astuple(column) for column in columns]))

    @property
    def columns(self) -> tuple[EncodedColumn, ...]:
        return tuple(
            EncodedColumn(*fields)
            for fields in json.loads(self.getOrDefault(self.selected))
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            "features", array_to_vector(feature_array(self.columns))
        )


def build_classifier_pipeline(
    classifier: Estimator, spec: FeatureSpec, k: int = MAX_FEATURES
) -> Pipeline:
    """Build a pipeline that fits preprocessing and the classifier together, to avoid leaking validation data."""
    return Pipeline(stages=[FeaturePreprocessor(spec, k), classifier])
