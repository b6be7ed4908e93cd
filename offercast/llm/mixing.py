"""Mixing sources to target weights by weighted fair queueing, with SQL functions only."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    least,
    lit,
    sequence,
    try_divide,
    xxhash64,
)

from offercast.llm.expressions import count_words, document_key, text_or_empty
from offercast.llm.relations import unused_column_name
from offercast.operators.numbering import with_cumulative_offsets
from offercast.sizing import prepare_lookup_table
from offercast.sources.folders import stage


@dataclass(frozen=True)
class MixResult:
    """What a mix takes, and in which order.

    `shares` has a row for each input row: `document` (a key with its `doc_id`), `source`, and in words `size`,
    `source_size`, `target` and `taken`. `schedule` has a row for each copy taken: `document`, `source`, `size`,
    `epoch`, the virtual `finish` time, and `start`, the number of words before it in the mix.
    """

    docs: DataFrame
    shares: DataFrame
    schedule: DataFrame

    def documents(self) -> DataFrame:
        """The mixed corpus in its order, with the input's columns and one row for each copy taken."""
        key = unused_column_name(self.docs, "document")
        start = unused_column_name(self.docs, "start")
        rows = self.docs.withColumn(key, _document_source_key())
        if (
            not self.shares.groupBy("document")
            .count()
            .filter(col("count") > 1)
            .isEmpty()
        ):
            # Each repeated row has places of its own in the schedule, and one of them can fill them all.
            copies = rows.dropDuplicates([key]).join(
                self.schedule.select("document", "start").toDF(key, start), key
            )
        else:
            places = prepare_lookup_table(
                self.schedule.groupBy("document")
                .agg(collect_list("start"))
                .toDF(key, start)
            )
            copies = rows.join(places, key).withColumn(start, explode(start))
        return copies.orderBy(start).drop(key, start)


def assign_round_robin_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """A table of `source` and `weight` that deals the weights in turn to the sources, by code point and null last."""
    sources = with_cumulative_offsets(
        docs.select("source").distinct(), [asc_nulls_last("source")], rank=lit(1)
    )
    weights = array(*(lit(float(weight)) for weight in cycle))
    return sources.select(
        "source", weights[(col("rank") % len(cycle)).cast("int")].alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_epochs: int,
    seed: int = 0,
) -> MixResult:
    """Fill a budget of `budget_share` times the corpus's words from the sources, in proportion to their weights.

    No source gives more than `max_epochs` times its size; what it cannot give is shared among the others by
    weight. Each source queues its documents in a shuffled order, once per epoch. A copy's virtual finish time is
    its source's words up to and including it, divided by the source's target. All copies are range-sorted by that
    time and cut off at the budget, so every prefix of the mix has the target proportions, and each source ends
    within about one document of its target. Documents are taken whole, however long.

    `weights` has the columns `source` and `weight`. Null is a source like any other; one without a positive weight
    gives nothing. Null and empty texts have size 0 and are never taken. Repeated rows and rows without an id queue
    like any others, and ties go by source and id, so reruns agree. Further columns are ignored, and an empty table
    gives an empty mix. All running totals are range-partitioned, so a large source spans many tasks.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "budget_share must not be negative, and max_epochs must be at least 1"
        )
    sizes = stage(
        docs.select(
            _document_source_key().alias("document"),
            "source",
            count_words(text_or_empty()).alias("size"),
        )
    )
    budget = budget_share * (sizes.agg(F.sum("size")).first()[0] or 0)

    shuffled = sizes.withColumn("turn", xxhash64(lit(seed), "document"))
    lined_up = stage(
        with_cumulative_offsets(
            shuffled, ["source", "turn", "document"], offset=col("size")
        )
    )
    sources = lined_up.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.min("offset").alias("first")
    )
    queues = _join_by_source(
        lined_up, _allocate_source_targets(sources, weights, budget, max_epochs)
    )
    queues = queues.withColumn("through", col("offset") - col("first") + col("size"))

    schedule = stage(_take_within_budget(queues, budget, max_epochs))
    progress = _join_by_source(
        queues, schedule.groupBy("source").agg(F.sum("size").alias("served"))
    )
    copies = floor(try_divide(col("served") - col("through"), "source_size")) + 1
    taken = coalesce(copies * col("size"), lit(0)).alias("taken")
    return MixResult(
        docs,
        progress.select("document", "source", "size", "source_size", "target", taken),
        schedule,
    )


def _document_source_key() -> Column:
    return document_key().withField("source", col("source"))


def _join_by_source(rows: DataFrame, by_source: DataFrame) -> DataFrame:
    table = prepare_lookup_table(by_source.withColumnRenamed("source", "listed"))
    return rows.join(table, col("source").eqNullSafe(col("listed")), "left").drop(
        "listed"
    )


def _allocate_source_targets(
    sources: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Give each source the smaller of its capacity and weight times a level, so that the targets fill the budget.

    Sources run dry in the order of capacity per weight. Taking the first few as dry and sharing the rest by weight
    never overestimates the level, and is exact for the right number, so the level is the largest such estimate.
    """
    positive = (
        weights.filter(col("weight") > 0)
        .groupBy("source")
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    weighted = stage(_join_by_source(sources, positive).fillna(0.0, ["weight"]))
    capacity = col("source_size") * max_epochs
    weight = col("weight")

    giving = weighted.filter(weight > 0).withColumn("dry_at", capacity / weight)
    spare = (giving.agg(F.sum(capacity)).first()[0] or 0) - budget
    lasting = with_cumulative_offsets(
        giving, [desc("dry_at"), "source"], later_capacity=capacity, later_weight=weight
    )
    estimate = (col("later_capacity") + capacity - spare) / (
        col("later_weight") + weight
    )
    level = lasting.agg(F.max(estimate)).first()[0] or 0.0
    return weighted.withColumn("target", least(capacity.cast("double"), weight * level))


def _take_within_budget(queues: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    waiting = queues.filter((col("size") > 0) & (col("target") > 0))
    copies = waiting.withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
    finish = (col("epoch") * col("source_size") + col("through")) / col("target")
    timed = copies.select("document", "source", "size", "epoch", finish.alias("finish"))
    ordered = with_cumulative_offsets(
        timed, ["finish", "source", "document"], start=col("size")
    )
    return ordered.filter(col("start") + col("size") <= budget)
