"""Read and write binary token files with Elias-Fano encoded document boundaries.

File layout (little-endian):

    header      "EFT1", bytes per token id, document count, null doc_id count, byte size of boundaries (all 32-bit)
    boundaries  start offset of each document in the token array, plus the final end offset; see `elias_fano`
    doc_ids     one signed 64-bit id per document, ascending; null ids come first and are stored as 0
    ids         token ids of all documents in one array, unsigned 16-bit, or 32-bit for a large vocabulary

A dataset is a folder of these files plus a Parquet `manifest` that lists them in order. Each task attempt writes to
unique file names and the manifest lists only files from successful attempts, so executor loss does not affect it.
"""

import os
import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, islice, pairwise
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from offercast.llm.batches import (
    from_flat_bytes,
    boundaries,
    map_batches,
    find_run_starts,
    iter_text_blocks,
)
from offercast.llm.elias_fano import EliasFano
from offercast.llm.tokenizing import broadcast_encoder
from offercast.operators.numbering import with_cumulative_offsets
from offercast.sources.folders import list_names, staged

ENCODER_BLOCK_BYTES = 4 << 20
BLOCKS_PER_FILE = 16

_MAGIC = b"EFT1"
_HEADER = "<4sIIII"
_HEADER_BYTES = struct.calcsize(_HEADER)
_IDS_PER_READ = 1 << 20
_IDS_PER_TASK = 1 << 25


class TokenFile:
    """Random-access reader for an open token file. Only the boundaries and `doc_ids` are held in memory."""

    def __init__(self, file: pa.NativeFile):
        magic, id_bytes, n_docs, null_count, boundary_bytes = struct.unpack(
            _HEADER, file.read(_HEADER_BYTES)
        )
        if magic != _MAGIC:
            raise ValueError("not a token file")
        self.boundaries = EliasFano.from_bytes(file.read(boundary_bytes))
        self.doc_ids = pa.array(
            np.frombuffer(file.read(8 * n_docs), "<i8"),
            mask=np.arange(n_docs) < null_count,
        )
        self._file = file
        self._id_bytes = id_bytes
        self._ids_at = file.tell()

    def tokens(self, doc_index: int, documents: int = 1) -> np.ndarray:
        """Read the token ids of `documents` consecutive documents, starting at `doc_index` within this file."""
        start, end = (
            int(self.boundaries.select(i)[0]) * self._id_bytes
            for i in (doc_index, doc_index + documents)
        )
        data = self._file.read_at(end - start, self._ids_at + start)
        if len(data) != end - start:
            raise ValueError("the token file is cut off")
        return np.frombuffer(data, f"<u{self._id_bytes}")


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int
) -> None:
    """Tokenize each text without truncation, append `end_id`, and write the token ids in ascending `doc_id` order.

    The folder must be new or empty, and on a file system that all executors can access through `pyarrow.fs`. Null
    and empty texts produce only `end_id`. Every row is written, including duplicates. Null ids sort first, and ties
    are broken by text. Extra columns are ignored, and empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    encoder = broadcast_encoder(spark, tokenizer_file)
    texts = docs.select(col("doc_id").cast("long"), "text")
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    schema = "file string, n_documents long, n_tokens long"
    with staged(
        map_batches(
            ordered, _write_files, schema, _resolve_path(folder), encoder, end_id
        )
    ) as files:
        with_cumulative_offsets(files, ["file"], start=col("n_tokens")).write.parquet(
            f"{folder}/manifest"
        )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per stored document, with `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` is a binary column of little-endian unsigned 32-bit integers, regardless of their width on disk.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    total_tokens = manifest.agg(F.sum("n_tokens")).first()[0] or 0
    n_partitions = max(
        spark.sparkContext.defaultParallelism, total_tokens // _IDS_PER_TASK
    )
    files = manifest.select("file", "start").repartition(n_partitions, "file")
    return map_batches(
        files,
        _read_files,
        "doc_id long, start long, n_tokens long, ids binary",
        _resolve_path(folder),
    )


def _resolve_path(folder: str) -> str:
    return folder if urlparse(folder).scheme else os.path.abspath(folder)


def _write_files(
    batches: Iterable[pa.RecordBatch], folder: str, encoder: Broadcast, end_id: int
) -> Iterator[pa.RecordBatch]:
    file_system, path = fs.FileSystem.from_uri(folder)
    file_system.create_dir(path)
    blocks = iter_text_blocks(batches, ENCODER_BLOCK_BYTES)
    for file_index, first_block in enumerate(blocks):
        doc_ids, ids, lengths = [], [], []
        for block in chain([first_block], islice(blocks, BLOCKS_PER_FILE - 1)):
            tokens, counts = encoder.value.encode(block)
            doc_ids.extend(block.rows["doc_id"].to_pylist())
            ids.append(np.insert(tokens, np.cumsum(counts), end_id))
            lengths.append(counts + 1)
        offsets = boundaries(np.concatenate(lengths))
        file_name = f"{TaskContext.get().partitionId():08d}-{file_index:06d}-{uuid.uuid4().hex}.tokens"
        with file_system.open_output_stream(f"{path}/{file_name}") as file:
            _write_file(file, pa.array(doc_ids, pa.int64()), offsets, ids)
        yield pa.record_batch(
            {
                "file": [file_name],
                "n_documents": [len(doc_ids)],
                "n_tokens": offsets[-1:],
            }
        )


def _write_file(
    file: pa.NativeFile, doc_ids: pa.Array, offsets: np.ndarray, ids: list[np.ndarray]
) -> None:
    encoded_offsets = EliasFano.encode(offsets).to_bytes()
    file.write(
        struct.pack(
            _HEADER,
            _MAGIC,
            ids[0].itemsize,
            len(doc_ids),
            doc_ids.null_count,
            len(encoded_offsets),
        )
    )
    for part in (encoded_offsets, doc_ids.fill_null(0).to_numpy().astype("<i8"), *ids):
        file.write(part)


def _read_files(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    file_system, path = fs.FileSystem.from_uri(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with file_system.open_input_file(f"{path}/{entry['file']}") as file:
            yield from _read_documents(TokenFile(file), entry["start"])


def _read_documents(reader: TokenFile, file_start: int) -> Iterator[pa.RecordBatch]:
    offsets = reader.boundaries.select(0, reader.boundaries.count)
    for start, end in pairwise(
        [*find_run_starts(offsets[:-1] // _IDS_PER_READ), len(reader.doc_ids)]
    ):
        batch_offsets = offsets[start : end + 1]
        ids = reader.tokens(start, end - start).astype("<u4").view(np.uint8)
        yield pa.record_batch(
            {
                "doc_id": reader.doc_ids[start:end],
                "start": file_start + batch_offsets[:-1],
                "n_tokens": np.diff(batch_offsets),
                "ids": from_flat_bytes(ids, 4 * (batch_offsets - batch_offsets[0])),
            }
        )
