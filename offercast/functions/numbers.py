"""Numeric expressions for amounts and probabilities."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exp, lit, try_divide, when
from pyspark.sql.types import DecimalType

DECISION_THRESHOLD = 0.5


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(number) < math.inf, number)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def predicted_label(probability: Column) -> Column:
    """Return 1 if the probability is strictly above `DECISION_THRESHOLD`, else 0."""
    return (probability > DECISION_THRESHOLD).cast("int")


def probability_decimal(probability: Column, precision: int = 6) -> Column:
    """Round the probability half up to five decimal places. With precision 5, a value of 1 overflows to null."""
    return probability.try_cast(DecimalType(precision, 5))
