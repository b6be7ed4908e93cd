"""An interpolated modified Kneser-Ney bigram model (Chen and Goodman, 1998), trained and scored on Spark.

Words are identified by their full 64-bit hashes, and a bigram is a pair of words. The word and bigram tables grow with
the corpus and are stored as sharded sorted arrays. Their most frequent entries are also broadcast, which does not
affect results. A broadcast word uses its frequency rank as its id to save space; any other word uses its hash.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from offercast.llm.batches import (
    TextBlock,
    boundaries,
    broadcast_with_code,
    frugally,
    map_batches,
    sum_by_key,
    iter_text_blocks,
)
from offercast.llm.expressions import text_hash
from offercast.llm.sorted_arrays import (
    SCHEMA,
    to_arrow_table,
    count_entries_per_row,
    lookup_sorted,
    merge_shards,
    pack,
    pack_into,
    pack_pairs,
    assign_shards,
    unpack,
    unpack_each,
    unpack_pairs,
)
from offercast.sizing import prepare_lookup_table
from offercast.sources.folders import stage, staged

WORDS_PER_SHARD = 2_000_000
MAX_BROADCAST_WORDS = 500_000
MAX_BROADCAST_BIGRAMS = 1_500_000
# Minimum vocabulary size for the uniform distribution, since a small corpus is missing most real words.
LEAST_VOCABULARY = 1 << 22

_START_OF_TEXT = 0
_STEP = 1 << 16
# Number of text blocks whose bigram counts are pre-aggregated before the shuffle.
_BLOCKS_PER_COUNT = 4
# A task flushes its partial word counts once it has this many distinct words.
_WORDS_PER_COUNT = 400_000
# Costs are fixed-point multiples of this many nats, so sums do not depend on summation order.
_COST_UNIT = 2.0**-16


@dataclass(frozen=True)
class Discounts:
    """Discounts subtracted from counts of 0, 1, 2, and 3 or more."""

    amounts: np.ndarray

    @classmethod
    def estimate(cls, histogram: Counter | np.ndarray) -> "Discounts":
        """Estimate discounts from the frequencies of counts 1 to 4, falling back to half the count on sparse data."""
        n = np.array([histogram[count] for count in range(1, 5)], float)
        counts = np.arange(1, 4)
        with np.errstate(divide="ignore", invalid="ignore"):
            amounts = counts - (counts + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:-1]
        return cls(
            np.append(
                0, np.where((amounts > 0) & (amounts < counts), amounts, counts / 2)
            )
        )

    def of(self, counts: np.ndarray) -> np.ndarray:
        return self.amounts[np.minimum(counts, 3)]


@dataclass(frozen=True)
class ShardLayout:
    """Assigns bigrams to shards. Ids below `ranked` are the start-of-text token and frequent words; the rest are rare.

    A bigram is sharded by its first rare word. If it has none, it is sharded by both ids to avoid hot keys.
    """

    shards: int
    ranked: int

    def shard(self, prev_word: np.ndarray, word: np.ndarray) -> np.ndarray:
        fallback_key = np.where(word >= self.ranked, word, prev_word << 32 | word)
        return assign_shards(
            np.where(prev_word >= self.ranked, prev_word, fallback_key), self.shards
        )

    def pack(
        self, prev_word: np.ndarray, word: np.ndarray, *amounts: np.ndarray
    ) -> pa.RecordBatch:
        return pack_pairs(self.shard(prev_word, word), prev_word, word, *amounts)

    def numbering(self, *ids: np.ndarray) -> "Numbering":
        return Numbering(
            self.ranked,
            np.unique(np.concatenate([arr[arr >= self.ranked] for arr in ids])),
        )


@dataclass(frozen=True)
class Numbering:
    """Maps rare words to task-local indices that follow the ranks, so a bigram fits in a single 64-bit key."""

    ranked: int
    rare: np.ndarray

    def keys(self, prev_word: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Encode id pairs as order-preserving keys. A pair of frequent words has the same key in every task."""
        return self._numbers(prev_word) << 32 | self._numbers(word)

    def pairs(self, keys: np.ndarray) -> tuple[np.ndarray, ...]:
        return tuple(map(self._ids, _split_bigram_keys(keys)))

    def _numbers(self, ids: np.ndarray) -> np.ndarray:
        indices, is_rare = ids.copy(), ids >= self.ranked
        indices[is_rare] = self.ranked + np.searchsorted(self.rare, ids[is_rare])
        return indices

    def _ids(self, indices: np.ndarray) -> np.ndarray:
        ids = indices.astype(np.uint64)
        is_rare = indices >= self.ranked
        ids[is_rare] = self.rare[indices[is_rare] - self.ranked]
        return ids


@dataclass(frozen=True)
class Smoothing:
    """Statistics needed for a bigram's probability, other than its count. Arrays use the indices from `Numbering`."""

    bigram_discounts: Discounts
    word_discounts: Discounts
    times_followed: np.ndarray
    mass_discounted: np.ndarray
    predecessors: np.ndarray
    distinct_bigrams: int
    uniform_mass: float

    def extended(self, neighbour_counts: list[np.ndarray]) -> "Smoothing":
        """Return a copy with more words appended, given their counts from `_count_neighbours`."""
        context_counts, *followers, predecessors = neighbour_counts
        discounted = sum(
            amount * n
            for amount, n in zip(
                self.bigram_discounts.amounts[1:], followers, strict=True
            )
        )
        return replace(
            self,
            times_followed=_downcast_counts(
                np.append(self.times_followed, context_counts)
            ),
            mass_discounted=np.append(self.mass_discounted, discounted),
            predecessors=_downcast_counts(np.append(self.predecessors, predecessors)),
        )

    def costs(
        self,
        keys: np.ndarray,
        counts: np.ndarray,
        in_doc_counts: np.ndarray,
        copies: np.ndarray,
    ) -> np.ndarray:
        """Return the negative log-probability of each bigram's in-document occurrences, holding out all `copies`."""
        costs = np.empty(len(keys), np.int64)
        for start in range(0, len(keys), _STEP):
            chunk = slice(start, start + _STEP)
            probs = np.minimum(
                self.probability(
                    keys[chunk], counts[chunk], in_doc_counts[chunk] * copies[chunk]
                ),
                1,
            )
            costs[chunk] = in_doc_counts[chunk] * np.rint(-np.log(probs) / _COST_UNIT)
        return costs

    def probability(
        self, keys: np.ndarray, counts: np.ndarray, held_out: np.ndarray
    ) -> np.ndarray:
        prev_word, word = _split_bigram_keys(keys)
        remaining = counts - held_out
        discount = self.bigram_discounts.of
        predecessors = self.predecessors[word] - ((remaining == 0) & (counts > 0))
        word_mass = (
            predecessors - self.word_discounts.of(predecessors) + self.uniform_mass
        )
        lower_order = word_mass / self.distinct_bigrams

        context_counts = self.times_followed[prev_word] - held_out
        discounted = (
            self.mass_discounted[prev_word] - discount(counts) + discount(remaining)
        )
        mass = remaining - discount(remaining) + discounted * lower_order
        return np.where(
            context_counts > 0, mass / np.maximum(context_counts, 1), lower_order
        )


@dataclass(frozen=True)
class KneserNey:
    """A fitted bigram model. `resident` broadcasts the frequent words' ranks and smoothing, and the frequent bigrams.

    Each shard of `rare_words` holds the neighbour counts of the non-broadcast words in that shard's bigrams.
    """

    docs: DataFrame
    layout: ShardLayout
    repeated_bigrams: DataFrame
    rare_words: DataFrame
    resident: Broadcast

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        shards: int,
        broadcast_bigrams: int = MAX_BROADCAST_BIGRAMS,
        broadcast_words: int = MAX_BROADCAST_WORDS,
    ) -> "KneserNey":
        """Fit the model on all bigrams of the ASCII-lowercased texts. Use one shard per `WORDS_PER_SHARD` words.

        Singleton bigrams contribute to all statistics but are not stored: a missing bigram defaults to a count of 1.
        """
        spark = docs.sparkSession
        texts = docs.select("text")
        with frugally(spark):
            ranking = _rank_words(texts, shards, broadcast_words)
            layout = ShardLayout(shards, 1 + len(ranking[0]))
            ranking_bc = broadcast_with_code(spark, ranking)
            partial_counts = map_batches(
                texts, _count_bigrams, SCHEMA, layout, ranking_bc
            ).groupBy("shard")
            with staged(
                partial_counts.applyInArrow(
                    lambda rows: _merge_bigrams(rows, layout), SCHEMA
                )
            ) as bigrams:
                ranking_bc.destroy()
                histogram = _build_count_histogram(bigrams, amounts=2)
                neighbour_counts = map_batches(
                    bigrams, _count_neighbours, SCHEMA, shards
                )
                words = stage(_shuffle_word_counts(neighbour_counts, bigrams, layout))
                smoothing = _fit_smoothing(
                    words.filter(col("role") != "copy").drop("role"), histogram, layout
                )
                rare_words = words.filter(col("role") != "ranked").drop("role")
                repeated = stage(
                    map_batches(bigrams, _filter_repeated_bigrams, SCHEMA, layout)
                )
            min_count = _find_min_count(histogram, broadcast_bigrams)
            keys, counts = _collect_sums_by_key(
                map_batches(
                    repeated, _filter_frequent_bigrams, SCHEMA, layout, min_count
                ),
                amounts=1,
            )
        resident = broadcast_with_code(
            spark, (ranking, smoothing, (keys, _downcast_counts(counts)))
        )
        return cls(docs, layout, repeated, rare_words, resident)

    def log_perplexities(self) -> DataFrame:
        """Return `doc_id` and `log_perplexity` (nats per word) for each document with an id and at least one word.

        Scoring is leave-one-out: a bigram's occurrences in the document and its exact duplicates, with or without an
        id, are held out. Otherwise noisy text would score well on the strength of its own counts.
        Frequent bigrams are looked up map-side to avoid hot keys; the rest are shuffled to their shard.
        """
        layout, resident = self.layout, self.resident

        def resolve_lookups(requests: pa.Table, model: pa.Table) -> pa.Table:
            return _resolve_bigram_lookups(requests, model, layout, resident.value[1])

        texts = _with_duplicate_counts(self.docs).filter(col("doc_id").isNotNull())
        lookups = map_batches(
            texts, _emit_bigram_lookups, f"{SCHEMA}, first_id long", layout, resident
        )
        words = self.rare_words.withColumn("of_words", lit(True))
        model_tables = words.union(
            self.repeated_bigrams.withColumn("of_words", lit(False))
        )
        cogrouped = lookups.groupBy("shard").cogroup(model_tables.groupBy("shard"))
        costs = cogrouped.applyInArrow(resolve_lookups, SCHEMA).groupBy("shard")
        with frugally(texts.sparkSession):
            return stage(
                costs.applyInArrow(
                    _compute_log_perplexity, "doc_id long, log_perplexity double"
                )
            )


def _with_duplicate_counts(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `text` and `copies`, the number of rows with the same text."""
    texts = docs.select(col("doc_id").cast("long"), "text", text_hash())
    duplicate_counts = prepare_lookup_table(
        texts.groupBy("text_hash").count().filter(col("count") > 1)
    )
    copies = coalesce("count", lit(1)).alias("copies")
    return texts.join(duplicate_counts, "text_hash", "left").select(
        "doc_id", "text", copies
    )


def _rank_words(
    texts: DataFrame, shards: int, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of up to `limit` most frequent words, and their 1-based frequency ranks."""
    with staged(
        merge_shards(
            map_batches(texts, _count_words, SCHEMA, shards), shards, amounts=1
        )
    ) as words:
        min_count = _find_min_count(_build_count_histogram(words, amounts=1), limit)
        hashes, counts = _collect_sums_by_key(
            map_batches(words, _filter_frequent_words, SCHEMA, min_count), amounts=1
        )
    return hashes, 1 + np.argsort(np.argsort(-counts, kind="stable")).astype(np.uint32)


def _count_words(
    batches: Iterable[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    hashes, counts = empty = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for block in iter_text_blocks(batches):
        block_hashes, block_counts = np.unique(
            block.words(lower=True).hashes, return_counts=True
        )
        hashes = np.append(hashes, block_hashes)
        counts = np.append(counts, block_counts)
        hashes, counts = sum_by_key(hashes, counts)
        if len(hashes) >= _WORDS_PER_COUNT:
            yield pack(shards, hashes, counts)
            hashes, counts = empty
    yield pack(shards, hashes, counts)


def _filter_frequent_words(
    batches: Iterable[pa.RecordBatch], least: int
) -> Iterator[pa.RecordBatch]:
    for hashes, counts in unpack_each(batches, amounts=1):
        yield pack(1, hashes[counts >= least], counts[counts >= least])


def _get_word_ids(
    block: TextBlock, ranking: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the id of each word and the number of words per text."""
    words = block.words(lower=True)
    hashes, inverse = np.unique(words.hashes, return_inverse=True)
    ranks = lookup_sorted(*ranking, hashes)
    return np.where(ranks > 0, ranks, hashes)[inverse], words.counts


def _build_bigram_keys(
    ids: np.ndarray, lengths: np.ndarray, layout: ShardLayout
) -> tuple[np.ndarray, Numbering]:
    """Return a bigram key for each word and its predecessor, and the numbering used to encode the keys."""
    prev_ids = np.roll(ids, 1)
    prev_ids[boundaries(lengths)[:-1][lengths > 0]] = _START_OF_TEXT
    numbering = layout.numbering(ids)
    return numbering.keys(prev_ids, ids), numbering


def _split_bigram_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return keys.view(np.int64) >> 32, keys.view(np.int64) & 0xFFFFFFFF


def _unpack_bigram_rows(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, ...]]:
    return (
        unpack_pairs(batch.slice(row, 1), amounts=1)
        for batch in batches
        for row in range(len(batch))
    )


def _count_bigrams(
    batches: Iterable[pa.RecordBatch], layout: ShardLayout, ranking: Broadcast
) -> Iterator[pa.RecordBatch]:
    encoded_blocks = (
        _get_word_ids(block, ranking.value) for block in iter_text_blocks(batches)
    )
    while blocks := list(islice(encoded_blocks, _BLOCKS_PER_COUNT)):
        keys, numbering = _build_bigram_keys(
            *map(np.concatenate, zip(*blocks, strict=True)), layout
        )
        keys, counts = np.unique(keys, return_counts=True)
        yield layout.pack(*numbering.pairs(keys), counts)


def _merge_bigrams(rows: pa.Table, layout: ShardLayout) -> pa.Table:
    *pairs, counts = unpack_pairs(rows, amounts=1)
    numbering = layout.numbering(*pairs)
    keys = numbering.keys(*pairs)
    del pairs
    keys, counts = sum_by_key(keys, counts)
    return to_arrow_table(layout.pack(*numbering.pairs(keys), counts))


def _bucket_counts(
    batches: Iterable[pa.RecordBatch], amounts: int
) -> Iterator[pa.RecordBatch]:
    for *_, counts in unpack_each(batches, amounts):
        dropped_bits = np.maximum(np.frexp(counts)[1] - 3, 0)
        lower_bounds, bucket_sizes = np.unique(
            counts >> dropped_bits << dropped_bits, return_counts=True
        )
        yield pa.record_batch({"least": lower_bounds, "entries": bucket_sizes})


def _build_count_histogram(rows: DataFrame, amounts: int) -> Counter:
    """Build a histogram of the last value column. Values above 8 keep three leading bits, giving under 256 buckets."""
    buckets = map_batches(rows, _bucket_counts, "least long, entries long", amounts)
    return Counter(dict(buckets.groupBy("least").sum("entries").collect()))


def _find_min_count(histogram: Counter, limit: int) -> int:
    """Return the lowest bucket threshold that selects at most `limit` entries, or the int64 maximum if none does."""
    min_count, cumulative = np.iinfo(np.int64).max, 0
    for count in sorted(histogram, reverse=True):
        cumulative += histogram[count]
        if cumulative <= limit:
            min_count = count
    return min_count


def _collect_sums_by_key(rows: DataFrame, amounts: int) -> tuple[np.ndarray, ...]:
    return sum_by_key(*unpack(rows.toArrow(), amounts))


def _count_neighbours(
    batches: Iterable[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    """Count each word's occurrences as a context, its followers seen once, twice and more, and its predecessors."""
    for prev_word, word, counts in _unpack_bigram_rows(batches):
        contexts, *context_stats = sum_by_key(
            prev_word, counts, counts == 1, counts == 2, counts > 2
        )
        next_words, predecessors = np.unique(word, return_counts=True)
        words, inverse = np.unique(np.append(contexts, next_words), return_inverse=True)
        totals = np.zeros((5, len(words)), np.int64)
        totals[:4, inverse[: len(contexts)]], totals[4, inverse[len(contexts) :]] = (
            context_stats,
            predecessors,
        )
        yield pack(shards, words, *totals)


def _fit_smoothing(
    words: DataFrame, bigram_hist: Counter, layout: ShardLayout
) -> Smoothing:
    """Build the smoothing tables for the frequent words. Discounts and uniform mass are estimated from all words."""
    predecessor_hist = _build_count_histogram(words, amounts=5)
    del predecessor_hist[0]
    word_discounts = Discounts.estimate(predecessor_hist)
    discounted = sum(
        word_discounts.of(count) * n for count, n in sorted(predecessor_hist.items())
    )
    uniform_mass = discounted / max(predecessor_hist.total(), LEAST_VOCABULARY)

    empty_tables = np.zeros((3, 0), np.int64)
    base = Smoothing(
        Discounts.estimate(bigram_hist),
        word_discounts,
        *empty_tables,
        bigram_hist.total(),
        uniform_mass,
    )
    _, *neighbour_counts = _collect_sums_by_key(
        map_batches(words, _filter_ranked_words, SCHEMA, layout), amounts=5
    )
    return base.extended(neighbour_counts)


def _filter_ranked_words(
    batches: Iterable[pa.RecordBatch], layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    for ids, *neighbour_counts in unpack_each(batches, amounts=5):
        yield pack(
            1, *(values[ids < layout.ranked] for values in (ids, *neighbour_counts))
        )


def _shuffle_word_counts(
    neighbour_counts: DataFrame, bigrams: DataFrame, layout: ShardLayout
) -> DataFrame:
    """Aggregate each word's counts and distribute them to the shards that need them, in a single shuffle.

    In its own shard, a word's `role` is "ranked" or "rare". A rare word is also replicated, with the role "copy", to
    every other shard that has a bigram ending in it.
    """

    def merge_and_replicate(partial_counts: pa.Table, requests: pa.Table) -> pa.Table:
        columns = sum_by_key(*unpack(partial_counts, amounts=5))
        requested_ids, requesting_shards = unpack(requests, amounts=1)
        order = np.argsort(requested_ids)
        is_rare = columns[0] >= layout.ranked
        positions = np.searchsorted(columns[0], requested_ids[order])
        by_role = {
            "ranked": pack(layout.shards, *(values[~is_rare] for values in columns)),
            "rare": pack(layout.shards, *(values[is_rare] for values in columns)),
            "copy": pack_into(
                requesting_shards[order], *(values[positions] for values in columns)
            ),
        }
        roles = [role for role, rows in by_role.items() for _ in range(len(rows))]
        return to_arrow_table(*by_role.values()).append_column(
            "role", pa.array(roles, pa.string())
        )

    requests = map_batches(bigrams, _request_remote_words, SCHEMA, layout)
    return (
        neighbour_counts.groupBy("shard")
        .cogroup(requests.groupBy("shard"))
        .applyInArrow(merge_and_replicate, f"{SCHEMA}, role string")
    )


def _request_remote_words(
    batches: Iterable[pa.RecordBatch], layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    """Yield the rare words that a shard's bigrams need from other shards, each paired with the requesting shard."""
    for prev_word, word, _ in _unpack_bigram_rows(batches):
        requesting_shard = layout.shard(prev_word[:1], word[:1])
        requested_ids = layout.numbering(word).rare
        requested_ids = requested_ids[
            assign_shards(requested_ids, layout.shards) != requesting_shard
        ]
        yield pack(
            layout.shards,
            requested_ids,
            np.repeat(requesting_shard, len(requested_ids)),
        )


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.int32) if counts.max(initial=0) < 2**31 else counts


def _filter_repeated_bigrams(
    batches: Iterable[pa.RecordBatch], layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    for prev_word, word, counts in _unpack_bigram_rows(batches):
        yield layout.pack(prev_word[counts > 1], word[counts > 1], counts[counts > 1])


def _filter_frequent_bigrams(
    batches: Iterable[pa.RecordBatch], layout: ShardLayout, least: int
) -> Iterator[pa.RecordBatch]:
    for prev_word, word, counts in _unpack_bigram_rows(batches):
        is_frequent = (counts >= least) & (np.maximum(prev_word, word) < layout.ranked)
        yield pack(
            1, prev_word[is_frequent] << 32 | word[is_frequent], counts[is_frequent]
        )


def _emit_bigram_lookups(
    batches: Iterable[pa.RecordBatch], layout: ShardLayout, resident: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield costs for broadcast bigrams, and lookup requests for the rest with document ids relative to `first_id`."""
    ranking, smoothing, frequent_bigrams = resident.value
    for block in iter_text_blocks(batches):
        word_ids, lengths = _get_word_ids(block, ranking)
        keys, numbering = _build_bigram_keys(word_ids, lengths, layout)
        keys, key_idx = np.unique(keys, return_inverse=True)
        key_idx, in_doc_counts = np.unique(
            key_idx * len(lengths) + np.repeat(np.arange(len(lengths)), lengths),
            return_counts=True,
        )
        key_idx, row_idx = np.divmod(key_idx, len(lengths))
        doc_ids = block.rows["doc_id"].to_numpy()
        keys = keys[key_idx]
        documents = doc_ids[row_idx]
        copies = block.rows["copies"].to_numpy()[row_idx]

        counts = lookup_sorted(*frequent_bigrams, keys)
        missing, found = counts == 0, counts > 0
        costs = np.zeros(len(keys), np.int64)
        costs[found] = smoothing.costs(
            keys[found], counts[found], in_doc_counts[found], copies[found]
        )
        resolved = _sum_costs_by_document(
            layout.shards, documents, costs, in_doc_counts
        )
        requests = layout.pack(
            *numbering.pairs(keys[missing]),
            documents[missing] - doc_ids.min(),
            in_doc_counts[missing],
            copies[missing],
        )
        yield resolved.append_column("first_id", pa.nulls(len(resolved), pa.int64()))
        yield requests.append_column(
            "first_id", pa.array(np.full(len(requests), doc_ids.min()))
        )


def _resolve_bigram_lookups(
    rows: pa.Table, model: pa.Table, layout: ShardLayout, smoothing: Smoothing
) -> pa.Table:
    rare_ids, *neighbour_counts = sum_by_key(
        *unpack(model.filter(model["of_words"]), amounts=5)
    )
    numbering = Numbering(layout.ranked, rare_ids)
    smoothing = smoothing.extended(neighbour_counts)
    *pairs, counts = unpack_pairs(model.filter(pc.invert(model["of_words"])), amounts=1)
    repeated = numbering.keys(*pairs), counts

    requests = rows.filter(rows["first_id"].is_valid())
    resolved = rows.filter(rows["first_id"].is_null()).drop_columns("first_id")
    *pairs, documents, in_doc_counts, copies = unpack_pairs(requests, amounts=3)
    keys = numbering.keys(*pairs)
    del pairs
    documents += np.repeat(
        requests["first_id"].to_numpy(), count_entries_per_row(requests)
    )
    costs = smoothing.costs(
        keys, np.maximum(lookup_sorted(*repeated, keys), 1), in_doc_counts, copies
    )
    # The resolved rows already carry each document's full word count, so shards need not send partial counts.
    in_doc_counts[:] = 0
    return to_arrow_table(
        *resolved.to_batches(),
        _sum_costs_by_document(layout.shards, documents, costs, in_doc_counts),
    )


def _sum_costs_by_document(
    shards: int, documents: np.ndarray, costs: np.ndarray, word_counts: np.ndarray
) -> pa.RecordBatch:
    return pack(shards, *sum_by_key(documents.view(np.uint64), costs, word_counts))


def _compute_log_perplexity(rows: pa.Table) -> pa.Table:
    documents, costs, word_counts = sum_by_key(*unpack(rows, amounts=2))
    return pa.table(
        {
            "doc_id": documents.view(np.int64),
            "log_perplexity": costs * _COST_UNIT / word_counts,
        }
    )
