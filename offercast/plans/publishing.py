"""Build and publish the outputs of a scored batch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct, when

from offercast.functions.keys import composite_key
from offercast.functions.numbers import probability_decimal
from offercast.schemas import OBLIGATION_KEY, PUBLISHED_KEY
from offercast.sources.csv_files import read_export, write_csv
from offercast.sources.warehouse import Warehouse


def published_id() -> Column:
    """Build the id `customer_id#origin_obligation_id#obligation_id`. It omits the month, so it may not be unique."""
    return composite_key(*PUBLISHED_KEY).alias("id")


def build_submission(predictions_df: DataFrame) -> DataFrame:
    """Return the id and predicted label of every row."""
    return predictions_df.select(published_id(), col("prediction").alias("label"))


def result(predictions_df: DataFrame) -> DataFrame:
    """Return the submission plus the probability to five decimal places. Labels use the unrounded probability."""
    probability = probability_decimal(col("probability")).alias("probability")
    return predictions_df.select(
        published_id(), col("prediction").alias("label"), probability
    )


def publish(
    df: DataFrame, name: str, warehouse: Warehouse, output_folder: str
) -> DataFrame:
    """Overwrite the table `name` and its CSV export with `df`, and return the export read back from CSV."""
    warehouse.drop(name)
    table_df = warehouse.replace(name, df)
    write_csv(table_df, f"{output_folder}/{name}")
    return read_export(warehouse.spark, f"{output_folder}/{name}", table_df.schema)


def build_offer_list(predictions_df: DataFrame) -> DataFrame:
    """Return one row per customer and month with a positive prediction, including the top-scoring obligation.

    Rows are pre-aggregated per obligation, so a customer with many rows does not become a hot key.
    """
    offer_probability = when(col("prediction") == 1, col("probability"))
    obligations_df = (
        predictions_df.dropna(subset=[*OBLIGATION_KEY, "period"])
        .groupBy(*OBLIGATION_KEY, "period")
        .agg(probability_decimal(F.max(offer_probability)).alias("offered"))
    )
    best_offer = F.min(
        when(col("offered").isNotNull(), struct(-col("offered"), "obligation_id"))
    )
    customers_df = obligations_df.groupBy("customer_id", "period").agg(
        count("*").alias("scored_obligations"),
        count("offered").alias("offered_obligations"),
        best_offer["obligation_id"].alias("best_obligation_id"),
        F.max("offered").alias("best_probability"),
    )
    return customers_df.filter(col("offered_obligations") > 0)


def find_duplicate_ids(predictions_df: DataFrame) -> DataFrame:
    """Return duplicate published ids, flagging those with conflicting predictions."""
    stats_df = (
        predictions_df.dropna(subset=list(PUBLISHED_KEY))
        .groupBy(*PUBLISHED_KEY)
        .agg(
            count("*").alias("row_count"),
            count_distinct("period").alias("periods"),
            F.min("probability").alias("min_probability"),
            F.max("probability").alias("max_probability"),
            (F.min("prediction") < F.max("prediction")).alias("conflicting"),
        )
    )
    return stats_df.filter(col("row_count") > 1).select(
        published_id(), *stats_df.columns[len(PUBLISHED_KEY) :]
    )
