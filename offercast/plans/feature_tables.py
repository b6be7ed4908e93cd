"""Build the training and scoring tables by joining each obligation and month to the previous month's features."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from offercast.functions.dates import month_from_parts
from offercast.functions.keys import composite_key
from offercast.functions.text import canonicalize
from offercast.operators.cleaning import null_non_finite
from offercast.operators.panel import (
    LAG_MONTH,
    PanelHotKeys,
    SpineJoin,
    latest_as_of,
    latest_per_key,
    get_months_to_read,
    prepare_panel,
    prepare_spine,
)
from offercast.operators.skew import HotKeys
from offercast.schemas import (
    LABEL,
    OBLIGATION_KEY,
    PAYMENT_COLUMNS,
    PROFILE_COLUMNS,
    PUBLISHED_KEY,
    SCORE_COLUMNS,
    SNAPSHOT_ORDER,
)
from offercast.sources.folders import stage

# Uppercase spelling variants of the small-firm subsegment, and its canonical value.
SMALL_FIRM_VARIANTS = ("PEQUENA", "PEQUE#O")
SMALL_FIRM = "PEQUE#O"


def select_profiles(snapshots: DataFrame) -> DataFrame:
    """Select the key, version and profile columns from snapshots with a non-null `customer_id`."""
    columns = [
        "customer_id",
        "snapshot_id",
        "snapshot_year",
        "snapshot_month",
        "ingestion_day",
    ]
    return snapshots.filter(col("customer_id").isNotNull()).select(
        *columns, *PROFILE_COLUMNS
    )


def clean_profiles(profiles: DataFrame) -> DataFrame:
    """Normalize the small-firm subsegment spelling and replace NaN and infinities with null."""
    subsegment = canonicalize(col("subsegment"), SMALL_FIRM_VARIANTS, SMALL_FIRM)
    return null_non_finite(profiles.withColumn("subsegment", subsegment))


def get_latest_profiles(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot for each customer. Nulls are not filled from older snapshots."""
    return clean_profiles(
        latest_per_key(select_profiles(snapshots), ["customer_id"], SNAPSHOT_ORDER)
    )


def get_point_in_time_profiles(snapshots: DataFrame, spine: DataFrame) -> DataFrame:
    """For each customer and month in a spine, return the latest snapshot dated before that month."""
    snapshot_month = month_from_parts(col("snapshot_year"), col("snapshot_month"))
    versions = select_profiles(snapshots).withColumn(LAG_MONTH, snapshot_month)
    return clean_profiles(
        latest_as_of(
            versions, prepare_spine(spine, "period"), ["customer_id"], SNAPSHOT_ORDER
        )
    )


@dataclass(frozen=True)
class History:
    """Feature sources joined to a spine: monthly payments, monthly upstream scores and customer profiles.

    Profiles come from `get_latest_profiles` or, to prevent data leakage in training, `get_point_in_time_profiles`.
    """

    payments: DataFrame
    scores: DataFrame
    profiles: DataFrame
    remembered: Mapping[DataFrame, PanelHotKeys] = field(
        default_factory=dict, repr=False, compare=False
    )

    @classmethod
    def of(cls, sources: Mapping[str, DataFrame]) -> "History":
        profiles = get_latest_profiles(sources["customer_snapshots"])
        return cls(sources["payments"], sources["obligation_scores"], profiles)

    def for_reuse(self, path: str | None = None) -> "History":
        """Return a copy with materialized profiles, so snapshots are not deduplicated again for each spine.

        The copy also caches hot keys for payments and scores. Neither may lose rows while it is in use.
        """
        hot_key_cache = {
            panel: PanelHotKeys(panel, OBLIGATION_KEY, "cutoff")
            for panel in (self.payments, self.scores)
        }
        return replace(
            self, profiles=stage(self.profiles, path), remembered=hot_key_cache
        )

    def for_inner_joins(self) -> "History":
        """Return this subset of a reused history with the full history's hot key cache, avoiding a second scan.

        Unsafe for left joins, which would drop rows whose hot key is missing from the subset.
        """
        return replace(
            self,
            remembered=dict(
                zip(
                    (self.payments, self.scores), self.remembered.values(), strict=False
                )
            ),
        )

    def hot_keys(
        self, panel: DataFrame, months: list[date] | None
    ) -> Callable[[], HotKeys] | None:
        """Return a callable that looks up the panel's hot keys in `months`, or None without months or a cache."""
        return (
            partial(self.remembered[panel].in_months, months)
            if months and panel in self.remembered
            else None
        )


def training_table(spine: DataFrame, history: History) -> DataFrame:
    """Build features for labelled rows that have a previous-month payment and scores, and a customer profile.

    With `History.of`, the customer's latest profile is used, even if it is dated after the outcome.
    """
    return _build_feature_table(
        spine.select(*PUBLISHED_KEY, LABEL, "period"), history, "inner"
    )


def scoring_table(spine: DataFrame, history: History) -> DataFrame:
    """Build features for every row to be scored. Columns from sources with no matching row are null."""
    return _build_feature_table(spine.select(*PUBLISHED_KEY, "period"), history, "left")


def join_lagged_payments(spine: DataFrame, payments: DataFrame, how: str) -> DataFrame:
    """Join the spine to the previous month's payments only."""
    dated_spine = prepare_spine(spine, "period")
    months = get_months_to_read(dated_spine, payments)
    spine_join = SpineJoin(dated_spine, how).with_panel(
        prepare_payment_panel(payments, months), OBLIGATION_KEY
    )
    return spine_join.rows().select(
        panel_key(), *spine.columns, "payment_month", *PAYMENT_COLUMNS
    )


def prepare_payment_panel(
    payments: DataFrame, months: list[date] | None = None
) -> DataFrame:
    """Prepare the payments panel and add `payment_month`, which is null for unmatched rows after a left join."""
    panel = prepare_panel(payments, OBLIGATION_KEY, "cutoff", PAYMENT_COLUMNS, months)
    return panel.withColumn("payment_month", col(LAG_MONTH))


def panel_key() -> Column:
    """Build the `customer_id#obligation_id#yyyy-MM-dd` key using the lag month. Joins use the typed columns."""
    return composite_key("customer_id", "obligation_id", LAG_MONTH).alias("panel_key")


def _build_feature_table(spine: DataFrame, history: History, how: str) -> DataFrame:
    dated_spine = prepare_spine(spine, "period")
    months = get_months_to_read(dated_spine, history.payments)
    profile_keys = [
        name for name in ("customer_id", LAG_MONTH) if name in history.profiles.columns
    ]
    payments = prepare_payment_panel(history.payments, months)
    scores = prepare_panel(
        history.scores, OBLIGATION_KEY, "cutoff", SCORE_COLUMNS, months
    )
    # Payments and scores have the same join keys, so the second of these joins needs no extra shuffle.
    spine_join = (
        SpineJoin(dated_spine, how)
        .with_dimension(
            history.profiles.select(*profile_keys, *PROFILE_COLUMNS), profile_keys
        )
        .with_panel(
            payments, OBLIGATION_KEY, history.hot_keys(history.payments, months)
        )
        .with_panel(scores, OBLIGATION_KEY, history.hot_keys(history.scores, months))
    )
    feature_cols = [*PAYMENT_COLUMNS, *PROFILE_COLUMNS, *SCORE_COLUMNS]
    return spine_join.rows().select(
        panel_key(), *spine.columns, "payment_month", *feature_cols
    )
