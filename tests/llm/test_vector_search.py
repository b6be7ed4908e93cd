import math

import numpy as np
import pytest

from offercast.llm import queries
from offercast.llm.bit_slices import BitSlices, to_bitmap
from offercast.llm.vector_search import BitSlicedIndex
from tests.comparing import assert_same_rows, assert_same_table
from tests.llm.corpora import run_reference_sql, with_conflicting_columns
from tests.samples import table

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>"


def test_nearest_vectors_match_reference_sql_on_shared_data(spark, data_dir):
    assert_same_table(
        queries.nearest_vectors(spark, data_dir),
        run_reference_sql("nearest_vectors", data_dir),
    )


@pytest.mark.parametrize(
    ("rows", "width", "bound"),
    [(1, 1, 1), (3, 2, 0), (65, 3, 1), (300, 40, 9), (70, 5, 10**8)],
)
def test_bitmap_arithmetic_equals_integer_arithmetic(rows, width, bound):
    rng = np.random.default_rng(rows)
    vectors, weights = (
        rng.integers(-bound, bound + 1, (count, width)) for count in (rows, 9)
    )
    candidate_mask = rng.random((9, rows)) < 0.8
    expected = [
        (query, row, scores[row])
        for query, scores in enumerate(weights @ vectors.T)
        for row in sorted(
            np.flatnonzero(candidate_mask[query]), key=(-scores).__getitem__
        )[:5]
    ]
    assert_same_rows(
        zip(
            *BitSlices.of(vectors).top(weights, to_bitmap(candidate_mask), 5),
            strict=True
        ),
        expected,
    )


def test_raises_when_dot_product_overflows_64_bits():
    vectors = np.array([[2**40], [0]])
    with pytest.raises(OverflowError, match="smaller scale"):
        BitSlices.of(vectors).top(vectors, to_bitmap(np.ones((2, 2), bool)), 1)


def test_handles_cross_block_ties_edge_case_rows_and_conflicting_columns(spark):
    rows = [(vec_id, [1.0, 0.5]) for vec_id in (9, 8, 7, 7, 6)] + [
        (1, [2.0]),
        (2, []),
        (3, [-0.1, 0.0, 5.0]),
    ]
    rows += [
        (None, [9.0, 9.0]),
        (10, None),
        (11, [9.0, None]),
        (12, [9.0, math.nan]),
        (13, [math.inf, 9.0]),
    ]
    vectors = with_conflicting_columns(table(EMBEDDING_SCHEMA, rows).coalesce(2))
    index = BitSlicedIndex.build(vectors, scale=2, block_rows=3)
    query_vectors = vectors.filter("vec_id in (7, 10, 12)")

    expected = [(1, 8), (6, 5), (8, 5), (9, 5), (2, 0), (3, -2)]
    for k in (3, 10):
        assert_same_rows(
            index.search(query_vectors, k),
            [(7, rank, *row) for rank, row in enumerate(expected[:k], start=1)],
        )
    assert index.search(table(EMBEDDING_SCHEMA, []), 3).collect() == []
    assert (
        BitSlicedIndex.build(table(EMBEDDING_SCHEMA, []))
        .search(query_vectors, 3)
        .collect()
        == []
    )
