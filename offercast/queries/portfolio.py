"""Access to a lender's tables in one directory and to the intermediate results shared by queries."""

from collections.abc import Iterator, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from offercast.ml.models import Model
from offercast.ml.registry import ChampionStore, load_serving_model, read_models
from offercast.plans.feature_tables import (
    History,
    get_point_in_time_profiles,
    scoring_table,
    training_table,
)
from offercast.plans.model_inputs import bad_label, filled_batch, model_frame
from offercast.schemas import OFFER_FEATURES, SOURCE_SCHEMAS, FeatureSpec
from offercast.sources.folders import new_temp_path, stage

TABLES = (
    *SOURCE_SCHEMAS,
    "landing_files",
    "saved_models",
    "extract_files",
    "extract_blocks",
)


class Portfolio(Mapping[str, DataFrame]):
    """Mapping of each name in `TABLES` to a DataFrame, read from `<folder>/<name>.parquet` on first access."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self.spark.read.parquet(self.path(name))
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(TABLES)

    def __len__(self) -> int:
        return len(TABLES)

    def path(self, name: str) -> str:
        if name not in TABLES:
            raise KeyError(name)
        return f"{self.folder}/{name}.parquet"

    @cached_property
    def history(self) -> History:
        return History.of(self)

    def training_table(self) -> DataFrame:
        return training_table(self["train_spine"], self.history)

    def point_in_time_training_table(self) -> DataFrame:
        profiles_df = get_point_in_time_profiles(
            self["customer_snapshots"], self["train_spine"]
        )
        return training_table(
            self["train_spine"],
            History(self["payments"], self["obligation_scores"], profiles_df),
        )

    def scoring_table(self) -> DataFrame:
        return scoring_table(self["score_spine"], self.history)

    def model_frame(self) -> DataFrame:
        # Filter before the joins because hot-key salting blocks predicate pushdown.
        return model_frame(
            training_table(self["train_spine"].filter(~bad_label()), self.history)
        )

    def stored_model_frame(self) -> DataFrame:
        """Materialize the model frame for queries that read it more than once."""
        return stage(self.model_frame())

    def filled_batch(self, spec: FeatureSpec = OFFER_FEATURES) -> DataFrame:
        """Return the scoring table with missing values imputed from the batch's own statistics."""
        return filled_batch(stage(self.scoring_table()), spec=spec)

    def models(self) -> dict[int, Model]:
        return read_models(self["saved_models"])

    def incumbent(self) -> Model:
        return load_serving_model(self["saved_models"])

    def champion_store(
        self, initial_model: Model | None = None, folder: str | None = None
    ) -> ChampionStore:
        """Open the champion store in `folder` or a temp directory; if empty, promote `initial_model` when given."""
        store = ChampionStore(self.spark, folder or new_temp_path(self.spark, "models"))
        if initial_model is not None and not store.version():
            store.promote(initial_model)
        return store
