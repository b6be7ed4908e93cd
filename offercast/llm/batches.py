"""Vectorized processing of Arrow text batches on executors, in blocks of bounded size."""

import pickle
import sys
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

BLOCK_BYTES = 3 << 19

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
# Per-row overhead added to the text size. This also bounds the number of rows per block.
_ROW_BYTES = 32
_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


@contextmanager
def frugally(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the Arrow batch size and clean up shuffle files as soon as each query finishes.

    Multiple copies of each batch are held off-heap, so Spark's default size would cause executor memory pressure.
    """
    conf_overrides = {
        "spark.sql.execution.arrow.maxBytesPerBatch": str(BLOCK_BYTES),
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    }
    original_conf = {key: spark.conf.get(key) for key in conf_overrides}
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def register_pickle_by_value() -> None:
    """Register this subpackage for pickling by value, so it does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])


def map_batches(
    df: DataFrame, func: Callable[..., Iterator[pa.RecordBatch]], schema: str, *args
) -> DataFrame:
    """Apply `func(batches, *args)` to the Arrow batches of each partition."""
    register_pickle_by_value()
    return df.mapInArrow(
        lambda batches: func(_release_memory_per_batch(batches), *args), schema
    )


def _release_memory_per_batch(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Release unused memory to the OS after each batch.

    Arrow and NumPy allocate from separate heaps, so a reused worker would otherwise retain the peak size of both.
    """
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object with its class definition. Each worker deserializes it once for all tasks."""
    register_pickle_by_value()
    # A plain broadcast would pickle the class by reference and be stored uncompressed on every executor's disk.
    payload = zlib.compress(cloudpickle.dumps(value), level=1)
    return spark.sparkContext.broadcast(
        _CallOnUnpickle(pickle.loads, _CallOnUnpickle(zlib.decompress, payload))
    )


@dataclass(frozen=True)
class _CallOnUnpickle:
    """Wrapper that unpickles to the result of `function(argument)`."""

    function: Callable
    argument: object

    def __reduce__(self) -> tuple:
        return self.function, (self.argument,)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def boundaries(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = boundaries(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def sum_by_key(keys: np.ndarray, *value_arrays: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the distinct keys in ascending order, followed by the per-key sums of each value array."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = find_run_starts(keys)
    return keys[starts], *(
        np.add.reduceat(values[order], starts) for values in value_arrays
    )


@dataclass(frozen=True)
class WordHashes:
    """Flattened 64-bit word hashes for multiple texts, with the word count of each text."""

    hashes: np.ndarray
    counts: np.ndarray

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and start index of each n-gram of `width` words. N-grams never cross text boundaries."""
        starts = concat_ranges(
            boundaries(self.counts)[:-1], np.maximum(self.counts - width + 1, 0)
        )
        hashes = np.zeros(max(len(self.hashes) - width + 1, 0), np.uint64)
        for offset in range(width):
            hashes = hashes * _GOLDEN_RATIO + self.hashes[offset : offset + len(hashes)]
        return splitmix64(hashes[starts]), starts


@dataclass(frozen=True)
class TextBlock:
    """A block of rows with their texts in one UTF-8 buffer. Text i spans `offsets[i]` to `offsets[i + 1]`."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    def texts(self) -> list[bytes]:
        return [self.data[start:end].tobytes() for start, end in pairwise(self.offsets)]

    def words(self, lower: bool = False) -> WordHashes:
        """Split the texts on ASCII whitespace and hash each word, optionally lowercasing A-Z first."""
        is_word_byte = np.pad(
            (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D)), 1
        )
        same_word = is_word_byte[1:] & is_word_byte[:-1]
        same_word[self.offsets] = False
        starts = np.flatnonzero(is_word_byte[1:] & ~same_word)
        ends = np.flatnonzero(is_word_byte[:-1] & ~same_word)
        data = self.data.tobytes()
        hashes = _hash_spans(data.lower() if lower else data, starts, ends - starts)
        return WordHashes(hashes, np.diff(np.searchsorted(starts, self.offsets)))


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[TextBlock]:
    """Split batches at row boundaries into blocks of about `block_bytes` of text. Null texts are treated as empty."""
    for batch in batches:
        row_sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _ROW_BYTES
        total_bytes = max(row_sizes.sum(), 1)
        starts = find_run_starts(
            boundaries(row_sizes)[:-1]
            * max(round(total_bytes / block_bytes), 1)
            // total_bytes
        )
        for start, end in pairwise([*starts, len(batch)]):
            rows = batch.slice(start, end - start)
            yield TextBlock(rows, *to_flat_bytes(rows["text"].fill_null("")))


def to_flat_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a data buffer and value offsets. Inverse of `to_flat_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash the full contents of each span in 8-byte chunks."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))

    def hash_at(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunks = uint64_view[positions] & _BYTE_MASKS[np.minimum(remaining, 8)]
        return splitmix64(
            splitmix64(chunks) + remaining.astype(np.uint64) * _GOLDEN_RATIO
        )

    hashes = hash_at(starts, lengths)
    long_idx = np.flatnonzero(lengths > 8)
    n_extra = (lengths[long_idx] - 1) // 8
    idx = np.repeat(long_idx, n_extra)
    offset = 8 * concat_ranges(np.ones_like(n_extra), n_extra)
    hashes[long_idx] += np.add.reduceat(
        hash_at(starts[idx] + offset, lengths[idx] - offset), boundaries(n_extra)[:-1]
    )
    return hashes
