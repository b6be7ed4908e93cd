"""Batch sequences by length, using bucket boundaries that minimise padding."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    get,
    least,
    lit,
    sequence,
    struct,
    xxhash64,
)

from offercast.operators.numbering import with_cumulative_offsets
from offercast.sizing import collect_summary
from offercast.sources.folders import stage


@dataclass(frozen=True)
class BatchingConfig:
    """Batching limits: `max_length` tokens per sequence and `token_budget` tokens per batch, including padding."""

    max_length: int = 4096
    buckets: int = 16
    token_budget: int = 65_536
    seed: int = 0

    def __post_init__(self):
        if self.buckets < 1 or not 1 <= self.max_length <= self.token_budget:
            raise ValueError(
                "there must be a bucket, and a batch must have room for one sequence of max_length"
            )


def find_optimal_boundaries(
    histogram: Mapping[int, int], max_buckets: int
) -> list[int]:
    """Return up to `max_buckets` padded lengths that minimise padding for a histogram of sequence lengths."""
    lengths = sorted(histogram)
    cumulative_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    # min_cost[j] is the minimum padded size of the sequences with the j shortest lengths, using the buckets so far.
    min_cost = cumulative_counts * np.array([0, *lengths])
    backpointers = [np.zeros(len(cumulative_counts), int)]
    for _ in range(min(max_buckets, len(lengths)) - 1):
        best_split = np.zeros(len(cumulative_counts), int)
        for end in range(len(lengths), 0, -1):
            split_costs = (
                min_cost[:end]
                + (cumulative_counts[end] - cumulative_counts[:end]) * lengths[end - 1]
            )
            best_split[end] = split_costs.argmin()
            min_cost[end] = split_costs[best_split[end]]
        backpointers.append(best_split)

    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(lengths[end - 1])
        end = backpointers.pop()[end]
    return boundaries[::-1]


def pack_batches(
    doc_lengths: DataFrame, config: BatchingConfig = BatchingConfig()
) -> DataFrame:
    """Assign all tokens to padded batches, given a DataFrame of `doc_id` and `n_tokens`.

    A document longer than `max_length` is split into sequences of that length plus a remainder. Buckets are chosen
    by dynamic programming over the sequence length histogram, which has at most `max_length` rows. Within a bucket,
    sequences are shuffled and assigned to batches that fill the token budget; only the last batch may be partial.
    Row numbering is range-partitioned, so a large bucket spans many tasks.

    Returns one row per sequence: `doc_id`, its `start` offset in the document, `n_tokens`, `padded_length`,
    `batch_id` (consecutive from 0) and `slot` in the batch. A null, zero or negative length produces no sequence.
    Duplicate rows and rows with a null id are packed normally, and the result is deterministic. Extra columns are
    ignored, and empty input produces empty output.
    """
    sequences = stage(_split_into_sequences(doc_lengths, config.max_length))
    histogram = dict(
        collect_summary(
            sequences.groupBy("n_tokens").count(), "lengths", config.max_length
        )
    )
    layout = _build_bucket_layout(histogram, config)

    bucket = get(F.filter(layout, lambda entry: entry["length"] >= col("n_tokens")), 0)
    shuffle_key = xxhash64(lit(config.seed), "doc_id", "start", "n_tokens")
    bucketed = sequences.withColumns({"bucket": bucket, "turn": shuffle_key})
    numbered = with_cumulative_offsets(
        bucketed, ["bucket.length", "turn", "doc_id", "start"], number=lit(1)
    )

    index_in_bucket = col("number") - col("bucket.first_sequence")
    batch_size = col("bucket.capacity")
    return numbered.select(
        *sequences.columns,
        col("bucket.length").alias("padded_length"),
        (
            col("bucket.first_batch")
            + call_function("div", index_in_bucket, batch_size)
        ).alias("batch_id"),
        (index_in_bucket % batch_size).alias("slot"),
    )


def _split_into_sequences(doc_lengths: DataFrame, max_length: int) -> DataFrame:
    token_count = col("n_tokens").cast("long")
    start = explode(
        sequence(lit(0).cast("long"), token_count - 1, lit(max_length).cast("long"))
    )
    sequences = doc_lengths.filter(token_count > 0).select(
        "doc_id", start.alias("start"), "n_tokens"
    )
    return sequences.withColumn(
        "n_tokens", least(token_count - col("start"), lit(max_length))
    )


def _build_bucket_layout(
    histogram: Mapping[int, int], config: BatchingConfig
) -> Column:
    """Build an array with each bucket's padded length, batch size, first sequence index and first batch id."""
    entries, first_sequence, first_batch = [], 0, 0
    for padded_length in find_optimal_boundaries(histogram, config.buckets):
        batch_size = config.token_budget // padded_length
        entries.append(
            struct(*map(lit, (padded_length, batch_size, first_sequence, first_batch)))
        )
        sequence_count = (
            sum(count for length, count in histogram.items() if length <= padded_length)
            - first_sequence
        )
        first_sequence += sequence_count
        first_batch += -(-sequence_count // batch_size)
    return array(*entries).cast(
        "array<struct<length:long,capacity:long,first_sequence:long,first_batch:long>>"
    )
