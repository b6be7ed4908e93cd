"""Exact top-k search by inner product over a bit-sliced index of quantised vectors."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, forall, row_number, transform

from offercast.llm.batches import map_batches
from offercast.llm.bit_slices import BitSlices, to_bitmap
from offercast.sources.folders import stage

ROWS_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 2048

# Batch queries so that their bitmaps total about this many words, which keeps the working set in the CPU cache.
_WORDS_PER_STEP = 1024


@dataclass(frozen=True)
class BitSlicedIndex:
    """A materialised index with one row per block of vectors. Each component x is quantised to floor(scale * x)."""

    blocks: DataFrame
    scale: float

    @classmethod
    def build(
        cls, vectors: DataFrame, scale: float = 256, block_rows: int = ROWS_PER_BLOCK
    ) -> "BitSlicedIndex":
        """Build the index from the `vec_id` and `embedding` columns within each partition, without a shuffle.

        Rows with a null id, a null vector, or a null or non-finite component are dropped. Short or empty vectors
        are zero-padded. Rows are not deduplicated, and other columns are ignored.
        """
        schema = "vec_ids binary, floor binary, slices binary"
        return cls(
            stage(
                map_batches(
                    _quantise_vectors(vectors, scale),
                    _build_index_blocks,
                    schema,
                    block_rows,
                )
            ),
            scale,
        )

    def search(
        self, queries: DataFrame, k: int, queries_per_block: int = QUERIES_PER_BLOCK
    ) -> DataFrame:
        """Return up to k indexed rows per query by largest integer inner product, excluding the query's own id.

        The output has `query_id`, `rank` (1-based), `vec_id` and `score`; ties go to the smaller `vec_id`. Queries
        use the same schema and quantisation as indexed rows and are deduplicated by id, keeping the smallest vector.
        The result is empty if either side is empty. Products that overflow 64 bits raise an error.

        Query blocks are cross joined with index blocks, so neither side is broadcast or limited in size.
        Each task emits only its top k rows per query.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        deduped = (
            _quantise_vectors(queries, self.scale)
            .groupBy("vec_id")
            .agg(F.min("vector").alias("vector"))
        )
        query_blocks = stage(
            map_batches(
                deduped,
                _build_query_blocks,
                "query_ids binary, weights binary",
                queries_per_block,
            )
        )
        block_pairs = self.blocks.join(query_blocks.hint("shuffle_replicate_nl"))
        candidates = map_batches(
            block_pairs, _search_blocks, "query_id long, vec_id long, score long", k
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= k)


def _quantise_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    components = col("embedding").cast("array<double>")
    all_finite = forall(components, lambda x: F.abs(x) < float("inf"))
    vector = transform(components, lambda x: F.floor(x * scale))
    return vectors.filter(col("vec_id").isNotNull() & all_finite).select(
        col("vec_id").cast("long"), vector.alias("vector")
    )


def _iter_matrices(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sorted ids and their zero-padded vectors in blocks of at most `rows` rows."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            block = batch.slice(start, rows).sort_by("vec_id")
            lengths = block["vector"].value_lengths().to_numpy()
            matrix = np.zeros((len(block), max(lengths.max(), 1)), np.int64)
            matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
                block["vector"].flatten().to_numpy()
            )
            if max(-int(matrix.min()), int(matrix.max())) >= 1 << 62:
                raise OverflowError(
                    "components do not fit into 64 bits; quantise with a smaller scale"
                )
            yield block["vec_id"].to_numpy(), matrix


def _to_single_row_batch(**arrays: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({name: [array.tobytes()] for name, array in arrays.items()})


def _build_index_blocks(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    for ids, vectors in _iter_matrices(batches, rows):
        bit_slices = BitSlices.of(vectors)
        yield _to_single_row_batch(
            vec_ids=ids, floor=bit_slices.floor, slices=bit_slices.slices
        )


def _build_query_blocks(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    for ids, vectors in _iter_matrices(batches, rows):
        yield _to_single_row_batch(query_ids=ids, weights=vectors)


def _search_blocks(
    batches: Iterable[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_pair in zip(*batch.columns, strict=True):
            yield from _search_block(
                *(np.frombuffer(value.as_py(), np.int64) for value in block_pair), k
            )


def _search_block(
    vec_ids: np.ndarray,
    floor: np.ndarray,
    slices: np.ndarray,
    query_ids: np.ndarray,
    weights: np.ndarray,
    k: int,
) -> Iterator[pa.RecordBatch]:
    num_words = -(-len(vec_ids) // 64)
    bit_slices = BitSlices(
        floor, slices.view(np.uint64).reshape(len(floor), -1, num_words)
    )
    weights = weights.reshape(len(query_ids), -1)[:, : len(floor)]
    weights = np.pad(weights, [(0, 0), (0, len(floor) - weights.shape[1])])
    step = max(_WORDS_PER_STEP // num_words, 1)
    for start in range(0, len(query_ids), step):
        batch_ids = query_ids[start : start + step]
        query_idx, row_idx, scores = bit_slices.top(
            weights[start : start + step], to_bitmap(batch_ids[:, None] != vec_ids), k
        )
        yield pa.record_batch(
            {
                "query_id": batch_ids[query_idx],
                "vec_id": vec_ids[row_idx],
                "score": scores,
            }
        )
