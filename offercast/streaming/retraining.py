"""Model retraining as outcomes arrive."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from offercast.ml.registry import ChampionStore
from offercast.plans.feature_tables import History, training_table
from offercast.plans.model_inputs import model_frame
from offercast.plans.training import TrainingConfig, hold_contest
from offercast.schemas import LABEL
from offercast.sizing import create_summary_df
from offercast.streaming.job import BatchTable, StreamingJob

log = logging.getLogger(__name__)

_DECISION_COLUMNS = """
    labelled_rows bigint, incumbent_score double, challenger_score double, promoted boolean, champion_version int
"""


class Retrainer(StreamingJob):
    """After each batch of outcomes, tune challenger models on all outcomes so far and compare them with the champion.

    The holdout split is determined by row key, so champions from this job are never evaluated on their training
    rows. Retraining is skipped until each label has `min_rows_per_label` rows. Each batch writes one row to
    `decisions`.
    """

    def __init__(
        self,
        folder: str,
        history: History,
        champions: ChampionStore,
        config: TrainingConfig,
        min_rows_per_label: int = 25,
    ):
        super().__init__(champions.spark, folder)
        self.history = history
        self.champions = champions
        self.config = config
        self.min_rows_per_label = min_rows_per_label
        self.labelled = BatchTable(self.spark, f"{folder}/labelled")
        self.decisions = BatchTable(self.spark, f"{folder}/decisions")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        version = self.champions.version()
        prior_decision_df = self.decisions.read_batch(batch_id)
        if (
            prior_decision_df is not None
            and prior_decision_df.first().champion_version <= version
        ):
            return
        new_df = model_frame(training_table(batch_df, self.history))
        self.labelled.write(new_df, batch_id)
        labelled_df = self.labelled.read_first(batch_id + 1, new_df.schema)
        label_counts = labelled_df.agg(
            count_if(col(LABEL) == 0), count_if(col(LABEL) == 1)
        ).first()

        scores, winner = (None, None), None
        if min(label_counts) >= self.min_rows_per_label:
            result = hold_contest(labelled_df, self.champions.incumbent(), self.config)
            metric = self.config.promotion_metric
            scores = (result.incumbent_score(metric), result.challenger_score(metric))
            winner = result.winner

        # Write the decision before promoting, so a retried batch can detect whether the promotion completed.
        should_promote = winner is not None
        decision = (
            sum(label_counts),
            *scores,
            should_promote,
            version + should_promote,
        )
        self.decisions.write(
            create_summary_df(self.spark, [decision], _DECISION_COLUMNS), batch_id
        )
        if should_promote:
            log.info(
                "batch %d puts version %d in service",
                batch_id,
                self.champions.promote(winner),
            )
