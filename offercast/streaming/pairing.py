"""Join outcomes to the previous month's payments, regardless of arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from offercast.operators.combining import union_tables, union_with_source
from offercast.operators.panel import (
    LAG_MONTH,
    SpineJoin,
    collect_lag_months,
    prepare_spine,
)
from offercast.plans.feature_tables import panel_key, prepare_payment_panel
from offercast.schemas import LABEL, OBLIGATION_KEY, PAYMENT_COLUMNS, PUBLISHED_KEY
from offercast.sizing import is_small
from offercast.streaming.job import BatchTable, StreamingJob

_JOIN_KEY = [*OBLIGATION_KEY, LAG_MONTH]
_VALUE_COLUMNS = {
    "outcome": ["origin_obligation_id", LABEL, "period"],
    "payment": ["payment_month", *PAYMENT_COLUMNS],
}


class PaymentStreamJoin(StreamingJob):
    """Join the outcome and payment streams, appending to `pairs` once both sides have arrived.

    A payment can be restated any number of months late, so rows can never be evicted. Spark's stream-stream join
    would keep the full history in its state store, row by row. This job instead stores it as Parquet partitioned
    by month, compacts it as it grows, and joins each batch only to the months it references.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.pairs = BatchTable(spark, f"{folder}/pairs")
        self._arrived = BatchTable(
            spark, f"{folder}/arrived", partition_by=("side", LAG_MONTH)
        )

    def transform(self, outcomes: DataFrame, payments: DataFrame) -> DataFrame:
        sides = {
            "outcome": prepare_spine(outcomes, "period"),
            "payment": prepare_payment_panel(payments),
        }
        union_df = union_with_source(
            {
                side: df.select(*_JOIN_KEY, *_VALUE_COLUMNS[side])
                for side, df in sides.items()
            },
            "side",
        )
        return union_df.dropna(subset=_JOIN_KEY)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._arrived.write(batch_df, batch_id)
        # Read the batch back to get size statistics, so a small batch's join keys can be broadcast to the history.
        new_df = self._arrived.read_batch(batch_id, batch_df.schema)
        history_df = self._arrived.read_first(batch_id, batch_df.schema)

        # Emit each pair in the batch that contains the later of its two rows.
        pairs = [
            _join_sides(
                _select_side(new_df, "outcome"), _select_side(new_df, "payment")
            ),
            _join_sides(
                _select_side(new_df, "outcome"), _select_side(history_df, "payment")
            ),
            _join_sides(
                _select_side(new_df, "payment"), _select_side(history_df, "outcome")
            ),
        ]
        columns = [
            panel_key(),
            *PUBLISHED_KEY,
            LABEL,
            "period",
            *_VALUE_COLUMNS["payment"],
        ]
        self.pairs.write(union_tables(pairs).select(*columns), batch_id)


def _select_side(df: DataFrame, side: str) -> DataFrame:
    return df.filter(col("side") == side).select(*_JOIN_KEY, *_VALUE_COLUMNS[side])


def _join_sides(new_df: DataFrame, buffered_df: DataFrame) -> DataFrame:
    if not is_small(buffered_df):
        buffered_df = buffered_df.filter(
            col(LAG_MONTH).isin(collect_lag_months(new_df))
        )
    return SpineJoin(new_df, "inner").with_panel(buffered_df, OBLIGATION_KEY).rows()
