"""Word shingling, with exact candidate generation and verification for Jaccard similarity joins."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, least, lit, row_number

from offercast.llm.batches import (
    TextBlock,
    WordHashes,
    boundaries,
    map_batches,
    iter_text_blocks,
)
from offercast.llm.relations import filter_groups
from offercast.sources.folders import stage


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size in words (`width`) and the minimum Jaccard similarity (`percent`) for two texts to match.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than `width` words has
    a single shingle containing all of them. A text with no words has no shingles and never matches.
    """

    width: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be at least 1, and percent between 1 and 100")


def hash_shingles(block: TextBlock, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes in one flat array, and the count per text."""
    words = block.words(lower=True)
    padding = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    padded = WordHashes(
        np.insert(words.hashes, np.repeat(np.cumsum(words.counts), padding), 0),
        words.counts + padding,
    )
    hashes, _ = padded.windows(width)
    offsets = boundaries(np.maximum(padded.counts - width + 1, 0))
    for start, end in pairwise(offsets):
        hashes[start:end].sort()

    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]], np.diff(boundaries(is_first[:-1])[offsets])


def verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the (`left`, `right`) pairs that meet the threshold, comparing full shingle sets rather than hashes.

    Put documents that appear in many pairs on the right. That join runs last, when the rows are wide enough for
    adaptive query execution to detect the skew and split the hot key.
    """
    for side in ("left", "right"):
        pairs = pairs.join(
            texts.select("doc_id", col("text").cast("binary")).toDF(
                side, f"{side}_text"
            ),
            side,
        )
    return map_batches(
        pairs, _filter_similar_pairs, "left long, right long", similarity
    )


def find_cross_group_candidates(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return candidate (`left`, `right`) pairs of documents in different groups, with no false negatives.

    `texts` has the columns `doc_id`, `group` and `text`. Uses prefix filtering: when each set is sorted by ascending
    document frequency, two similar sets must share a shingle in their prefixes. Boilerplate common to many documents
    sorts last and so generates no pairs. Documents are never compared within their own group, however large it is.
    """
    prefixes = stage(_get_prefix_shingles(texts, similarity))
    percent = similarity.percent
    size = col("size")
    rest = col("rest")
    # The smaller set of a pair must share a larger fraction of its shingles, so a shorter prefix is enough.
    smaller = prefixes.filter(rest * (100 + percent) >= 2 * percent * size)
    smaller = smaller.toDF(
        "shingle", "right", "other_group", "other_size", "other_rest"
    )
    other_size = col("other_size")
    other_rest = col("other_rest")
    can_match = (other_size <= size) & (
        least(rest, other_rest) * (100 + percent) >= percent * (size + other_size)
    )

    bound_aggs = F.min(other_size).alias("other_size"), F.max(other_rest).alias(
        "other_rest"
    )
    group_bounds = smaller.groupBy("shingle", "other_group").agg(*bound_aggs)
    group_matches = prefixes.join(group_bounds, "shingle").filter(
        (col("group") != col("other_group")) & can_match
    )
    pairs = (
        group_matches.drop("other_size", "other_rest")
        .join(smaller, ["shingle", "other_group"])
        .filter(can_match)
    )
    is_canonical_order = (other_size < size) | (col("right") < col("doc_id"))
    return (
        pairs.filter(is_canonical_order)
        .select(col("doc_id").alias("left"), "right")
        .distinct()
    )


def _get_prefix_shingles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each document's prefix: the shingles that could be the first it shares with a similar document.

    `rest` is the number of shingles remaining in the sorted set, including the current one.
    """
    schema = "doc_id long, group long, size long, shingle long"
    shingles = map_batches(texts, _explode_shingles, schema, similarity.width)
    shared = filter_groups(
        shingles, "shingle", col("documents") > 1, documents=(F.sum, lit(1))
    )
    rest = (
        row_number()
        .over(Window.partitionBy("doc_id").orderBy(desc("documents"), "shingle"))
        .cast("long")
    )
    ranked = shared.select("shingle", "doc_id", "group", "size", rest.alias("rest"))
    return ranked.filter(100 * col("rest") >= similarity.percent * col("size"))


def _explode_shingles(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        hashes, sizes = hash_shingles(block, width)
        docs = block.rows.select(["doc_id", "group"]).append_column(
            "size", pa.array(sizes)
        )
        rows = docs.take(np.repeat(np.arange(len(sizes)), sizes))
        yield rows.append_column("shingle", pa.array(hashes.view(np.int64)))


def _filter_similar_pairs(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    def get_shingles(text: pa.Scalar) -> set[tuple[bytes, ...]]:
        words = text.as_py().lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(similarity.width, len(words)))
                ),
                strict=False,
            )
        )

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= similarity.percent * (
            len(left) + len(right) - overlap
        )

    for batch in batches:
        mask = map(
            is_similar,
            map(get_shingles, batch["left_text"]),
            map(get_shingles, batch["right_text"]),
        )
        yield batch.select(["left", "right"]).filter(pa.array(mask, pa.bool_()))
