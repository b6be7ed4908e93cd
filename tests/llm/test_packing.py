import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from tokenizers import Tokenizer

from offercast.llm import queries
from offercast.llm.packing import BatchingConfig, find_optimal_boundaries, pack_batches
from tests.comparing import assert_same_rows
from tests.llm.corpora import read_shared_rows, with_conflicting_columns
from tests.samples import table

LENGTH_SCHEMA = "doc_id bigint, n_tokens bigint"


def padded_size(histogram: dict[int, int], boundaries) -> int:
    return sum(
        count * min(b for b in boundaries if b >= length)
        for length, count in histogram.items()
    )


def assert_packed(rows: list, lengths: list[tuple], config: BatchingConfig) -> None:
    max_length = config.max_length
    sequences = [
        (doc_id, start, min(max_length, n - start))
        for doc_id, n in lengths
        for start in range(0, n or 0, max_length)
    ]
    assert_same_rows((row[:3] for row in rows), sequences)

    boundaries = find_optimal_boundaries(
        Counter(row[2] for row in sequences), config.buckets
    )
    batches = defaultdict(list)
    for row in rows:
        assert row.padded_length == min(b for b in boundaries if b >= row.n_tokens)
        batches[row.batch_id, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    for (batch_id, length), slots in batches.items():
        assert sorted(slots) == list(range(len(slots)))
        assert len(slots) * length <= config.token_budget
        assert (
            len(slots) == config.token_budget // length
            or (batch_id + 1, length) not in batches
        )


@pytest.mark.parametrize("seed", range(12))
def test_bucket_boundaries_minimize_padding(seed):
    rng = random.Random(seed)
    histogram = {
        length: rng.choice([1, 2, 50]) for length in rng.sample(range(1, 60), 1 + seed)
    }
    num_buckets = 1 + (seed + 2) % 5
    max_length = max(histogram)
    candidates = (
        (*subset, max_length)
        for size in range(num_buckets)
        for subset in combinations(histogram, size)
    )
    boundaries = find_optimal_boundaries(histogram, num_buckets)

    assert len(boundaries) <= num_buckets
    assert padded_size(histogram, boundaries) == min(
        padded_size(histogram, candidate) for candidate in candidates
    )


def test_packs_all_tokens_in_shared_data(spark, data_dir):
    tokenizer = Tokenizer.from_file(queries.get_default_tokenizer_path())
    lengths = [
        (row["doc_id"], len(tokenizer.encode(row["text"]).ids))
        for row in read_shared_rows(data_dir)
    ]
    assert_packed(
        queries.length_batches(spark, data_dir).collect(), lengths, BatchingConfig()
    )


def test_packing_is_deterministic_with_edge_case_rows_and_conflicting_columns(spark):
    lengths = [
        (1, None),
        (2, 0),
        (3, -4),
        (4, 16),
        (5, 17),
        (6, 5_000),
        (None, 3),
        (None, 3),
        (7, 9),
        (7, 2),
    ]
    lengths += [(8, 5)] * 50
    config = BatchingConfig(max_length=16, buckets=3, token_budget=40)
    lengths_df = with_conflicting_columns(table(LENGTH_SCHEMA, lengths))
    packed = pack_batches(lengths_df, config).collect()

    assert_packed(packed, lengths, config)
    assert_same_rows(pack_batches(lengths_df.repartition(3), config), packed)
    assert pack_batches(table(LENGTH_SCHEMA, [])).collect() == []
