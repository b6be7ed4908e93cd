"""Monthly model evaluation metrics, updated as outcomes arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offercast.ml.models import Model, score
from offercast.operators.combining import union_tables
from offercast.operators.metrics import CONFUSION_COUNTS, confusion_counts, with_metrics
from offercast.plans.feature_tables import History, training_table
from offercast.plans.model_inputs import model_frame
from offercast.sources.tables import VersionedTable
from offercast.streaming.job import StreamingJob


class MonthlyMetrics(StreamingJob):
    """Aggregate a stream of outcomes into one `metrics` row per month. Late outcomes update their original month.

    Each batch adds its confusion counts to the stored totals and commits exactly one version, so the version
    number shows whether a retried batch has already been applied.
    """

    def __init__(
        self, spark: SparkSession, folder: str, history: History, model: Model
    ):
        super().__init__(spark, folder)
        self.history, self.model = history, model
        self.metrics = VersionedTable(spark, f"{folder}/metrics")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.metrics.version() > batch_id:
            return
        scored_df = score(
            model_frame(training_table(batch_df, self.history)), self.model
        )
        counts_df = scored_df.groupBy("period").agg(*confusion_counts())
        if (existing_df := self.metrics.read()) is not None:
            sum_exprs = [F.sum(name).alias(name) for name in CONFUSION_COUNTS]
            counts_df = (
                union_tables([counts_df, existing_df]).groupBy("period").agg(*sum_exprs)
            )
        self.metrics.replace(with_metrics(counts_df))
