"""Tables that map 64-bit keys to integer amounts, stored as sharded sorted arrays.

Each row holds one shard's sorted, delta-encoded keys and their parallel arrays of amounts, all encoded as varints.
An entry takes about four bytes in a shuffle, and Spark's per-row overhead is amortized over thousands of entries.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from offercast.llm.batches import (
    from_flat_bytes,
    boundaries,
    to_flat_bytes,
    find_run_starts,
    splitmix64,
    register_pickle_by_value,
    sum_by_key,
)

SCHEMA = "shard int, keys binary, amounts array<binary>"

_ARROW_SCHEMA = pa.schema(
    {"shard": pa.int32(), "keys": pa.binary(), "amounts": pa.list_(pa.binary())}
)


def pack(shards: int, keys: np.ndarray, *amounts: np.ndarray) -> pa.RecordBatch:
    """Hash-partition ascending unsigned keys and their non-negative amounts into one row per non-empty shard."""
    return pack_into(assign_shards(keys, shards), keys, *amounts)


def assign_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    return (splitmix64(keys) % np.uint64(shards)).astype(np.min_scalar_type(shards))


def pack_into(
    shard_ids: np.ndarray, keys: np.ndarray, *amounts: np.ndarray
) -> pa.RecordBatch:
    """Pack entries like `pack`, using an explicit shard id for each entry."""
    order = np.argsort(shard_ids, kind="stable")
    shard_ids, keys = shard_ids[order], keys[order]
    starts = find_run_starts(shard_ids)
    deltas = _delta_encode(keys, starts)

    by_amount = pa.concat_arrays(
        [_encode_varints(values[order].astype(np.uint64), starts) for values in amounts]
    )
    by_row = by_amount.take(
        np.arange(len(by_amount)).reshape(len(amounts), len(starts)).T.ravel()
    )
    lists = pa.ListArray.from_arrays(np.arange(len(starts) + 1) * len(amounts), by_row)
    return pa.record_batch(
        [shard_ids[starts].astype(np.int32), _encode_varints(deltas, starts), lists],
        schema=_ARROW_SCHEMA,
    )


def unpack(rows: pa.Table | pa.RecordBatch, amounts: int) -> tuple[np.ndarray, ...]:
    """Decode packed rows into a key array followed by `amounts` value arrays, each concatenated in row order."""
    keys = _delta_decode(_decode_varints(rows["keys"]), count_entries_per_row(rows))
    return keys, *(
        _decode_varints(pc.list_element(rows["amounts"], index)).view(np.int64)
        for index in range(amounts)
    )


def unpack_each(
    batches: Iterable[pa.RecordBatch], amounts: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Lazily apply `unpack` to one row at a time."""
    return (
        unpack(batch.slice(row, 1), amounts)
        for batch in batches
        for row in range(len(batch))
    )


def pack_pairs(
    shard_ids: np.ndarray, first: np.ndarray, second: np.ndarray, *amounts: np.ndarray
) -> pa.RecordBatch:
    """Pack ascending key pairs like `pack_into`, also delta-encoding the second keys that share a first key."""
    order = np.argsort(shard_ids, kind="stable")
    deltas = np.empty_like(second)
    deltas[order] = _delta_encode(
        second[order],
        np.append(find_run_starts(shard_ids[order]), find_run_starts(first[order])),
    )
    return pack_into(shard_ids, first, deltas, *amounts)


def unpack_pairs(
    rows: pa.Table | pa.RecordBatch, amounts: int
) -> tuple[np.ndarray, ...]:
    """Decode rows produced by `pack_pairs` into first keys, second keys and amounts."""
    first, deltas, *amount_arrays = unpack(rows, 1 + amounts)
    run_offsets = np.sort(
        np.append(boundaries(count_entries_per_row(rows)), find_run_starts(first))
    )
    return (
        first,
        _delta_decode(deltas.view(np.uint64), np.diff(run_offsets)),
        *amount_arrays,
    )


def count_entries_per_row(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    data, offsets = to_flat_bytes(rows["keys"])
    return np.diff(np.searchsorted(np.flatnonzero(data < 0x80), offsets))


def to_arrow_table(*batches: pa.RecordBatch) -> pa.Table:
    return pa.Table.from_batches(
        [batch.cast(_ARROW_SCHEMA) for batch in batches], _ARROW_SCHEMA
    )


def merge_shards(rows: DataFrame, shards: int, amounts: int) -> DataFrame:
    """Merge each shard's rows into a single row, summing amounts by key."""

    def merge(group: pa.Table) -> pa.Table:
        return to_arrow_table(pack(shards, *sum_by_key(*unpack(group, amounts))))

    register_pickle_by_value()
    return rows.groupBy("shard").applyInArrow(merge, SCHEMA)


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Look up the values of `query_keys` by binary search, returning 0 for missing keys."""
    if not len(keys):
        return np.zeros(len(query_keys), values.dtype)
    positions = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[positions] == query_keys, values[positions], 0)


def _delta_encode(keys: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return each key's difference from the previous key, or the key itself at each index in `starts`."""
    deltas = np.diff(keys, prepend=np.uint64(0))
    deltas[starts] = keys[starts]
    return deltas


def _delta_decode(deltas: np.ndarray, run_lengths: np.ndarray) -> np.ndarray:
    """Invert `_delta_encode` for consecutive runs of the given lengths."""
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(deltas)])
    return prefix_sums[1:] - np.repeat(
        prefix_sums[boundaries(run_lengths)[:-1]], run_lengths
    )


def _encode_varints(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Encode values as unsigned LEB128 varints, beginning a new binary element at each index in `starts`.

    Each byte holds seven bits, least significant first, with the high bit set if more bytes follow.
    """
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << bits
    offsets = boundaries(sizes)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        data[positions] = values.astype(np.uint8) | 0x80
        remaining = np.flatnonzero(values > 0x7F)
        values = values[remaining] >> 7
        positions = positions[remaining] + 1
    data[offsets[1:] - 1] &= 0x7F
    return from_flat_bytes(data, np.append(offsets[starts], len(data)))


def _decode_varints(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    data, _ = to_flat_bytes(column)
    positions = np.flatnonzero(data < 0x80)
    values = data[positions].astype(np.uint64)
    active_indices = np.arange(len(positions))
    while len(remaining := np.flatnonzero(data[positions - 1] > 0x7F)):
        active_indices = active_indices[remaining]
        positions = positions[remaining] - 1
        values[active_indices] = values[active_indices] << 7 | data[positions] & 0x7F
    return values
