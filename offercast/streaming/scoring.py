"""Score obligations as they arrive."""

from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from offercast.ml.registry import ChampionStore
from offercast.operators.imputation import FillValues
from offercast.plans.feature_tables import History, scoring_table
from offercast.plans.scoring import SCORED_COLUMNS, predict
from offercast.streaming.job import BatchTable, StreamingJob


class SpineScorer(StreamingJob):
    """Score a stream of rows and append them to `predictions` with the `model_version` used.

    Each batch uses the current champion, so a promotion takes effect without a restart. Missing values are
    imputed from the fixed `fills`, so a row's score does not depend on the other rows in its batch.
    """

    def __init__(
        self, folder: str, history: History, fills: FillValues, champions: ChampionStore
    ):
        super().__init__(champions.spark, folder)
        self.history = history
        self.fills = fills
        self.champions = champions
        self.predictions = BatchTable(self.spark, f"{folder}/predictions")
        self._load_champion = lru_cache(maxsize=1)(champions.load)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        version = self.champions.version()
        scored_df = predict(
            scoring_table(batch_df, self.history),
            self._load_champion(version),
            self.fills,
        )
        self.predictions.write(
            scored_df.select(*SCORED_COLUMNS, lit(version).alias("model_version")),
            batch_id,
        )
