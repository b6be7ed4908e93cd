"""Source table schemas, model feature definitions and schema validation."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT = StringType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Schemas of the five sources as delivered. A spine lists the obligations and months to train
# on or score; `period`, `cutoff` and `last_maintained` are integers that start with yyyyMM.
SOURCE_SCHEMAS = {
    "train_spine": _build_schema(
        customer_id=_LONG,
        origin_obligation_id=_LONG,
        obligation_id=_LONG,
        period=_LONG,
        label=_INT,
    ),
    "score_spine": _build_schema(
        customer_id=_LONG, origin_obligation_id=_LONG, obligation_id=_LONG, period=_LONG
    ),
    "payments": _build_schema(
        customer_id=_LONG,
        obligation_id=_LONG,
        cutoff=_LONG,
        installment=_DOUBLE,
        paid=_DOUBLE,
        payment_flag=_TEXT,
    ),
    "customer_snapshots": _build_schema(
        snapshot_id=_LONG,
        customer_id=_LONG,
        snapshot_year=_INT,
        snapshot_month=_INT,
        ingestion_day=_INT,
        last_maintained=_LONG,
        customer_type=_TEXT,
        income=_DOUBLE,
        assets=_DOUBLE,
        segment=_TEXT,
        subsegment=_TEXT,
        expenses=_DOUBLE,
        net_worth=_DOUBLE,
        min_wage=_DOUBLE,
        remarks=_TEXT,
    ),
    "obligation_scores": _build_schema(
        customer_id=_LONG,
        obligation_id=_LONG,
        cutoff=_LONG,
        batch=_INT,
        p_propensity=_DOUBLE,
        p_early_alert=_DOUBLE,
        p_self_cure=_DOUBLE,
    ),
}

# The date column of each monthly source.
MONTH_COLUMNS = {
    "train_spine": "period",
    "score_spine": "period",
    "payments": "cutoff",
    "obligation_scores": "cutoff",
}

# `obligation_id` comes first because sorts are fastest with a high-cardinality leading key.
OBLIGATION_KEY = ("obligation_id", "customer_id")
PUBLISHED_KEY = ("customer_id", "origin_obligation_id", "obligation_id")
ROW_IDS = ("panel_key", *PUBLISHED_KEY, "period")
SNAPSHOT_ORDER = ("snapshot_year", "snapshot_month", "ingestion_day", "snapshot_id")

PAYMENT_COLUMNS = ("installment", "paid", "payment_flag")
UPSTREAM_PROBABILITIES = ("p_propensity", "p_early_alert", "p_self_cure")
SCORE_COLUMNS = ("batch", *UPSTREAM_PROBABILITIES)
PROFILE_COLUMNS = (
    "customer_type",
    "income",
    "assets",
    "segment",
    "subsegment",
    "expenses",
    "net_worth",
    "min_wage",
)

LABEL = "label"


@dataclass(frozen=True)
class FeatureSpec:
    """A model's input features, in encoding order."""

    numeric: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()

    @property
    def features(self) -> tuple[str, ...]:
        return (*self.numeric, *self.categorical)


OFFER_FEATURES = FeatureSpec(
    numeric=(
        "installment",
        "paid",
        "income",
        "assets",
        "expenses",
        "net_worth",
        *UPSTREAM_PROBABILITIES,
    ),
    categorical=("payment_flag", "customer_type", "batch", "segment", "subsegment"),
)


def columns_of_type(schema: StructType, data_type: type[DataType]) -> list[str]:
    return [field.name for field in schema if isinstance(field.dataType, data_type)]


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise a ValueError listing any required columns that are missing from `df`."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"required columns are absent: {', '.join(missing)}")


def require_schema(df: DataFrame, schema: StructType, table_name: str) -> None:
    """Raise a ValueError listing any `schema` columns that are missing from `df` or have a different type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'absent')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError(f"{table_name}: {'; '.join(mismatches)}")
