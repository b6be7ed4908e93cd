"""Executor-side step of a large file scan: merge many small byte fragments into a few large chunks."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def join_pieces(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate `bytes` across consecutive rows with the same `file_id` and `section`, splitting every `size` bytes."""
    for (file_id, section), runs in groupby(_runs(batches), itemgetter(0)):
        for index, chunk in enumerate(_rechunk((data for _, data in runs), size)):
            yield pa.record_batch(
                {
                    "file_id": [file_id],
                    "section": [section],
                    "number": [index],
                    "bytes": [chunk],
                }
            )


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int], bytes]]:
    for batch in batches:
        keys = np.column_stack([batch["file_id"], batch["section"]])
        boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries, len(batch)]):
            fragments = pa.ListArray.from_arrays(
                [start, end], batch["bytes"].cast(pa.binary())
            )
            yield tuple(keys[start]), pc.binary_join(fragments, b"")[0].as_py()


def _rechunk(chunks: Iterable[bytes], size: int) -> Iterator[bytes]:
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk
        while len(buffer) > size:
            yield bytes(buffer[:size])
            del buffer[:size]
    yield bytes(buffer)
