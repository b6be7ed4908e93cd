"""Join monthly history and the latest version of a dimension to a spine.

A spine lists entities and months. A panel holds facts by entity and month. Both use `lag_month` as
the month join key.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial
from threading import Lock
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, last, lit, max_by, struct
from pyspark.sql.types import IntegralType

from offercast.functions.conditions import all_of
from offercast.functions.dates import (
    is_in_months,
    may_be_in_month_range,
    month_start,
    shift_month,
)
from offercast.operators.cleaning import null_non_finite
from offercast.operators.combining import union_tables
from offercast.operators.skew import (
    HotKeys,
    find_hot_keys,
    find_hot_keys_of_each,
    salted_join,
)
from offercast.session import run_concurrently
from offercast.sizing import collect_summary, is_small

LAG_MONTH = "lag_month"


def prepare_spine(spine: DataFrame, period: str, lag: int = 1) -> DataFrame:
    """Convert the compact date `period` to its month start and add `lag_month`, `lag` months earlier."""
    dated_spine = spine.withColumn(period, month_start(col(period)))
    return dated_spine.withColumn(LAG_MONTH, shift_month(col(period), -lag))


def collect_lag_months(spine: DataFrame) -> list[date]:
    """Collect the distinct, non-null lag months of a prepared spine in ascending order."""
    return sorted(
        month
        for (month,) in collect_summary(
            spine.select(LAG_MONTH).distinct().dropna(), "months"
        )
    )


def get_months_to_read(spine: DataFrame, panel: DataFrame) -> list[date] | None:
    """Return a prepared spine's lag months, or None if the panel is too small to justify the extra scan."""
    return None if is_small(panel) else collect_lag_months(spine)


def prepare_panel(
    panel: DataFrame,
    keys: Sequence[str],
    cutoff: str,
    values: Sequence[str],
    months: Sequence[date] | None = None,
) -> DataFrame:
    """Select a panel's keys, month and values, replacing NaN and infinities with null.

    If `months` is given, all other months are filtered out at the scan, before any shuffle.
    """
    if months and isinstance(panel.schema[cutoff].dataType, IntegralType):
        panel = panel.filter(
            may_be_in_month_range(col(cutoff), min(months), max(months))
        )
    if months is not None:
        panel = panel.filter(is_in_months(col(cutoff), months))
    return null_non_finite(
        panel.select(*keys, month_start(col(cutoff)).alias(LAG_MONTH), *values)
    )


def newest(values: Sequence[str], order_by: Sequence[str]) -> Column:
    """Aggregate to a struct of `values` from the row that sorts highest by `order_by`, with nulls lowest."""
    return max_by(struct(*values), struct(*order_by))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row that sorts highest by `order_by`, which should end with a tiebreaker.

    Partial aggregation keeps one row per key in each task, limiting the shuffle for keys with many versions.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(newest(value_cols, order_by).alias("_newest"))
    return latest_df.select(*keys, "_newest.*").select(*df.columns)


def latest_as_of(
    versions: DataFrame, spine: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """For each key and lag month in a spine, return the latest version with the same or an earlier `lag_month`.

    Both sides are first deduplicated by key and month, so the number of months bounds each window partition.
    """
    month_keys = [*keys, LAG_MONTH]
    value_cols = [name for name in versions.columns if name not in month_keys]
    monthly_versions = versions.groupBy(*month_keys).agg(
        newest(value_cols, order_by).alias("_version")
    )
    spine_keys = spine.select(*month_keys).distinct().withColumn("_asked", lit(True))
    as_of_window = (
        Window.partitionBy(*keys)
        .orderBy(LAG_MONTH, "_asked")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    timeline = union_tables([monthly_versions, spine_keys]).dropna(subset=month_keys)
    forward_filled = timeline.withColumn(
        "_version", last("_version", ignorenulls=True).over(as_of_window)
    )
    return forward_filled.filter(col("_asked") & col("_version").isNotNull()).select(
        *month_keys, "_version.*"
    )


class PanelHotKeys:
    """Hot key cache for a panel joined to many spines. Each month is scanned on first request."""

    def __init__(self, panel: DataFrame, keys: Sequence[str], cutoff: str):
        self._panel = panel
        self._keys = keys
        self._cutoff = cutoff
        self._searched = set()
        self._hot = {}
        self._lock = Lock()

    def in_months(self, months: Sequence[date]) -> HotKeys:
        with self._lock:
            if uncached_months := sorted(set(months) - self._searched):
                panel = prepare_panel(
                    self._panel, self._keys, self._cutoff, (), uncached_months
                )
                self._hot |= find_hot_keys(panel, [*self._keys, LAG_MONTH])
                self._searched.update(uncached_months)
            return {
                key: num_salts
                for key, num_salts in self._hot.items()
                if key[-1] in months
            }


class _JoinSide(NamedTuple):
    rows: DataFrame
    keys: tuple[str, ...]
    hot_keys: Callable[[], HotKeys]


@dataclass(frozen=True)
class SpineJoin:
    """A chain of inner or left joins on a prepared spine. Null keys never match; duplicate keys fan out."""

    spine: DataFrame
    how: str
    partners: tuple[_JoinSide, ...] = ()

    def with_dimension(self, dimension: DataFrame, keys: Sequence[str]) -> Self:
        """Add a join to a table with one row per key, such as the result of `latest_per_key`."""
        return self._with(dimension, tuple(keys), hot_keys=dict)

    def with_panel(
        self,
        panel: DataFrame,
        keys: Sequence[str],
        hot_keys: Callable[[], HotKeys] | None = None,
    ) -> Self:
        """Add a join to a prepared panel on the exact lag month, with no fallback to earlier months.

        The panel is scanned for hot keys unless a `hot_keys` callable is provided.
        """
        return self._with(panel, (*keys, LAG_MONTH), hot_keys)

    def rows(self) -> DataFrame:
        """Return the joined rows. Hot keys are detected in all inputs up front, so no join has to run twice."""
        spine = self.spine
        if self.how == "inner":
            # Spark would infer this filter, but could not push it down past the salting.
            spine = spine.filter(
                all_of(
                    col(key).isNotNull() for side in self.partners for key in side.keys
                )
            )
        find_spine_hot_keys = partial(
            find_hot_keys_of_each, spine, [side.keys for side in self.partners]
        )
        hot_key_jobs = [find_spine_hot_keys, *(side.hot_keys for side in self.partners)]
        spine_hot_keys, *hot_keys_per_side = run_concurrently(
            spine.sparkSession, hot_key_jobs
        )

        joined = spine
        for (right, keys, _), right_hot_keys in zip(
            self.partners, hot_keys_per_side, strict=True
        ):
            joined = salted_join(
                joined, right, keys, self.how, spine_hot_keys[keys], right_hot_keys
            )
            # Duplicate keys on the right side now skew the joined result too.
            spine_hot_keys[keys] = Counter(spine_hot_keys[keys]) | Counter(
                right_hot_keys
            )
        return joined

    def _with(
        self,
        right: DataFrame,
        keys: tuple[str, ...],
        hot_keys: Callable[[], HotKeys] | None,
    ) -> Self:
        if is_small(self.spine) and not is_small(right):
            # Broadcast the keys of a small spine, such as a micro-batch, to filter the large table before its shuffle.
            right = right.join(
                broadcast(self.spine.select(*keys).distinct()), list(keys), "left_semi"
            )
        side = _JoinSide(right, keys, hot_keys or partial(find_hot_keys, right, keys))
        return replace(self, partners=(*self.partners, side))
