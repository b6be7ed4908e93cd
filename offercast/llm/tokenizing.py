"""Encode texts as token ids using a vocabulary file from the `tokenizers` library."""

from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from offercast.llm.batches import (
    TextBlock,
    from_flat_bytes,
    boundaries,
    broadcast_with_code,
    frugally,
    map_batches,
    concat_ranges,
    iter_text_blocks,
)
from offercast.sources.folders import stage

# A worker clears its cache of encoded words once it exceeds this size.
_REMEMBERED_BYTES = 40 << 20
_PIECES_PER_CALL = 2_000


class CachingEncoder:
    """Tokenizer wrapper that caches encoded words and returns exactly the same ids as encoding whole texts.

    Byte-level BPE never merges two bytes that are not adjacent in any of its tokens, such as a letter followed by a
    space, so a text can safely be split between them. Other tokenizer types receive whole texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._separable = _find_separable_pairs(tokenizer)
        self.id_type = np.dtype(
            "<u2" if max(tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
        )
        self._forget()

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return the block's token ids in one flat array, and the token count per text."""
        starts, lengths, counts = self._locate(block)
        return self._ids[concat_ranges(starts, lengths)], counts

    def count(self, block: TextBlock) -> np.ndarray:
        """Return the token count of each text in the block."""
        return self._locate(block)[2]

    def _locate(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split and cache the block. Return each piece's cache offset and token count, and the total per text."""
        is_split = np.zeros(len(block.data) + 1, bool)
        is_split[2:-1] = _find_safe_splits(block.data, self._separable)
        is_split[block.offsets] = True
        splits = np.flatnonzero(is_split)
        pieces = from_flat_bytes(block.data, splits).dictionary_encode()
        slots = self._remember(pieces.dictionary)
        codes = pieces.indices.to_numpy()
        lengths = (self._bounds[slots + 1] - self._bounds[slots])[codes]
        return (
            self._bounds[slots][codes],
            lengths,
            np.diff(boundaries(lengths)[np.searchsorted(splits, block.offsets)]),
        )

    def _remember(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache slots of the given distinct pieces, encoding and caching any misses."""
        if (
            self._pieces.nbytes + self._ids.nbytes + self._bounds.nbytes
            > _REMEMBERED_BYTES
        ):
            self._forget()
        match_indices = (
            pc.index_in(self._pieces, value_set=pieces).fill_null(-1).to_numpy()
        )
        slots = np.full(len(pieces), -1)
        slots[match_indices[match_indices >= 0]] = np.flatnonzero(match_indices >= 0)
        cache_misses = pieces.filter(slots < 0)
        slots[slots < 0] = len(self._pieces) + np.arange(len(cache_misses))

        ids, lengths = [self._ids], []
        for start in range(0, len(cache_misses), _PIECES_PER_CALL):
            texts = cache_misses.slice(start, _PIECES_PER_CALL).to_pylist()
            decoded = [text.decode(errors="replace") for text in texts]
            encoded = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in decoded
            ]
            ids.append(np.fromiter(chain.from_iterable(encoded), self.id_type))
            lengths.extend(map(len, encoded))
        self._bounds = np.concatenate(
            [
                self._bounds[:-1],
                len(self._ids) + boundaries(np.array(lengths, np.int64)),
            ]
        )
        self._pieces, self._ids = pa.concat_arrays(
            [self._pieces, cache_misses]
        ), np.concatenate(ids)
        return slots

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.binary())
        self._ids = np.zeros(0, self.id_type)
        self._bounds = np.zeros(1, np.int64)


def broadcast_encoder(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    """Load a tokenizer from a local file and broadcast it, so that each worker holds one `CachingEncoder`."""
    return broadcast_with_code(
        spark, CachingEncoder(Tokenizer.from_file(tokenizer_file))
    )


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Materialize `doc_id` and `n_tokens` for each row, without adding special tokens. Null texts have zero tokens."""
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)
    texts = docs.select(col("doc_id").cast("long"), "text")
    with frugally(docs.sparkSession):
        return stage(
            map_batches(texts, _count_tokens, "doc_id long, n_tokens long", encoder)
        )


def _count_tokens(
    batches: Iterable[pa.RecordBatch], encoder: Broadcast
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        yield pa.record_batch(
            {"doc_id": block.rows["doc_id"], "n_tokens": encoder.value.count(block)}
        )


def _find_separable_pairs(tokenizer: Tokenizer) -> np.ndarray:
    """Return a mask of byte pairs that are safe to split after a visible character, indexed by 256 * first + second."""
    separable = np.full((256, 256), _is_plain_byte_bpe(tokenizer))
    if separable.any():
        added = {
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        }
        printable = {
            ord(symbol) for symbol in ByteLevel.alphabet() if ord(symbol) < 256
        }
        char_to_byte = dict(enumerate(sorted(set(range(256)) - printable), 256))
        for token in tokenizer.get_vocab():
            for pair in pairwise(
                token.encode()
                if token in added
                else token.translate(char_to_byte).encode("latin-1")
            ):
                separable[pair] = False
        # Never split inside a UTF-8 character, or before an apostrophe, which could then start a contraction.
        separable[:, 0x80:0xC0] = separable[:, ord("'")] = False
    return separable.ravel()


def _is_plain_byte_bpe(tokenizer: Tokenizer) -> bool:
    model = tokenizer.model
    pre_tokenizer = tokenizer.pre_tokenizer
    added = tokenizer.get_added_tokens_decoder().values()
    if (
        tokenizer.normalizer
        or not isinstance(model, BPE)
        or not isinstance(pre_tokenizer, ByteLevel)
    ):
        return False
    uses_word_boundaries = (
        model.continuing_subword_prefix
        or model.end_of_word_suffix
        or model.ignore_merges
    )
    uses_context = pre_tokenizer.add_prefix_space or any(
        token.rstrip or token.single_word for token in added
    )
    return not (uses_word_boundaries or uses_context or model.dropout or model.fuse_unk)


def _find_safe_splits(data: np.ndarray, separable: np.ndarray) -> np.ndarray:
    """Return a mask over `data[2:]` marking the bytes where a new piece can start.

    A split must follow a visible character: printable non-space ASCII, or U+00C0 to U+07FF.
    """
    after_ascii = (data[1:-1] > 0x20) & (data[1:-1] < 0x7F)
    after_two_byte_char = (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    return separable[data[1:-1].astype(np.uint16) << 8 | data[2:]] & (
        after_ascii | after_two_byte_char
    )
