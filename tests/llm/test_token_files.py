import os
import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from offercast.llm import queries, token_files, tokenizing
from offercast.llm.batches import iter_text_blocks
from offercast.llm.elias_fano import EliasFano
from offercast.llm.token_files import TokenFile, read_token_files, write_token_files
from offercast.llm.tokenizing import CachingEncoder
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    documents,
    generate_text,
    read_shared_rows,
    with_conflicting_columns,
)


def expected_documents(rows: list[tuple], end_id: int) -> list[tuple]:
    """Return the expected `read_token_files` output for pre-sorted (doc_id, text) rows."""
    tokenizer = Tokenizer.from_file(queries.get_default_tokenizer_path())
    encoded = [
        np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id], "<u4"
        )
        for _, text in rows
    ]
    offsets = accumulate(map(len, encoded), initial=0)
    return [
        (row[0], offset, len(ids), ids.tobytes())
        for row, ids, offset in zip(rows, encoded, offsets, strict=False)
    ]


def test_token_export_matches_expected_checksums_on_shared_data(spark, data_dir):
    rows = sorted((row["doc_id"], row["text"]) for row in read_shared_rows(data_dir))
    expected = [
        (*metadata, zlib.crc32(token_bytes))
        for *metadata, token_bytes in expected_documents(rows, end_id=0)
    ]
    assert_same_rows(queries.token_export(spark, data_dir), expected)


def test_handles_edge_case_rows_conflicting_columns_and_orphaned_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_files, "ENCODER_BLOCK_BYTES", 64)
    monkeypatch.setattr(token_files, "BLOCKS_PER_FILE", 2)
    rows = [
        (None, "no id"),
        (-5, None),
        (0, ""),
        (1, "a 😀"),
        (1, "a 😀"),
        (1, "b"),
        (2, generate_text(2, 30_000)),
    ]
    rows += [(doc_id, generate_text(doc_id, 9)) for doc_id in (3, 4, 5, 2**62)]
    write_token_files(
        with_conflicting_columns(documents(rows[::-1])),
        str(tmp_path),
        queries.get_default_tokenizer_path(),
        50256,
    )
    files = sorted(tmp_path.glob("*.tokens"))
    expected = expected_documents(rows, 50256)
    (tmp_path / "00000000-000000-lost.tokens").write_bytes(b"EFT1 cut off")

    assert len(files) > 2
    assert_same_rows(read_token_files(spark, str(tmp_path)), expected)
    with pa.OSFile(str(files[0])) as file:
        assert TokenFile(file).tokens(1).tolist() == [50256]
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(rows), str(tmp_path), queries.get_default_tokenizer_path(), 0
        )


def test_empty_input_writes_empty_dataset(spark, tmp_path):
    write_token_files(
        documents([]), str(tmp_path), queries.get_default_tokenizer_path(), 0
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_encoder_matches_full_text_tokenization(vocabulary, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 50_000)
    fragments = [
        *"abdelmrstvQ019 \n\t\r'.,!?-_$<|>éßñя中😀²",
        "  ",
        "'s",
        "'ll",
        " the",
    ]
    fragments += map(chr, (0x00, 0x1C, 0x85, 0xA0, 0x301, 0x2003, 0x2028, 0x3000))
    rng = random.Random(0)
    texts = [
        "".join(rng.choices([*fragments, "<|endoftext|>"], k=rng.randrange(30)))
        for _ in range(8_000)
    ]
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    )
    encoder, encoded = CachingEncoder(tokenizer), []
    for block in iter_text_blocks([pa.record_batch({"text": texts})], 20_000):
        ids, counts = encoder.encode(block)
        encoded += [
            doc_tokens.tolist() for doc_tokens in np.split(ids, np.cumsum(counts)[:-1])
        ]
    assert encoded == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(
    ("count", "largest"),
    [(1, 0), (2, 2**62), (256, 100), (257, 10**6), (5_000, 5_000_000)],
)
def test_elias_fano_round_trips_with_near_optimal_size(count, largest):
    values = np.sort(np.random.default_rng(count).integers(largest + 1, size=count))
    serialized = EliasFano.encode(values).to_bytes()
    restored = EliasFano.from_bytes(serialized)

    assert (
        restored.select(0, count).tolist()
        == [restored.select(i)[0] for i in range(count)]
        == values.tolist()
    )
    assert 8 * len(serialized) <= count * (2.2 + np.log2(max(largest / count, 1))) + 128
    with pytest.raises(IndexError):
        restored.select(count)
