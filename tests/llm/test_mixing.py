from collections import Counter
from itertools import cycle

import pytest

from offercast.llm import queries
from offercast.llm.mixing import mix_sources
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    documents,
    generate_text,
    read_shared_rows,
    with_conflicting_columns,
    split_words,
)
from tests.samples import table

pytestmark = pytest.mark.usefixtures("spark")


def reference_mix_targets(sizes: dict) -> dict:
    """Allocate the budget by weight, repeatedly capping sources at two epochs and redistributing the remainder."""
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((3, 1, 2))
        )
    )
    capped = {}
    while True:
        share = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            weights.values()
        )
        if not (
            over_cap := [
                source
                for source, weight in weights.items()
                if weight * share > 2 * sizes[source]
            ]
        ):
            return capped | {
                source: weight * share for source, weight in weights.items()
            }
        for source in over_cap:
            capped[source] = 2.0 * sizes[source]
            del weights[source]


def assert_standard_mix(allocations: list, rows: list[tuple]) -> None:
    """Check allocations against the reference targets. `rows` holds (doc_id, source, size) for each input row."""
    sizes, sampled_sizes = Counter(), Counter()
    for _, source, size in rows:
        sizes[source] += size
    targets = reference_mix_targets(sizes)
    actual = [
        (row.doc_id, row.source, row.size, row.source_size, row.target)
        for row in allocations
    ]
    assert_same_rows(actual, [(*row, sizes[row[1]], targets[row[1]]) for row in rows])

    for row in allocations:
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[row.source] += row.taken
    for source, target in targets.items():
        assert abs(sampled_sizes[source] - target) <= max(
            0.1 * target, *(row[2] for row in rows if row[1] == source)
        )
    assert (
        0 <= 1.5 * sizes.total() - sampled_sizes.total() < max(row[2] for row in rows)
    )


def test_source_mix_approximates_targets_on_shared_data(spark, data_dir):
    rows = [
        (row["doc_id"], row["source"], len(split_words(row["text"])))
        for row in read_shared_rows(data_dir)
    ]
    assert_standard_mix(queries.source_mix(spark, data_dir).collect(), rows)


def test_every_prefix_respects_weights_regardless_of_partitioning():
    docs = documents(
        (i, generate_text(i, 5 + i % 7), "en", "aabc"[i % 4]) for i in range(200)
    )
    weights = table("source string, weight int", [("a", 3), ("b", 1), ("c", 0)])
    first, second = (
        mix_sources(df, weights, 0.5, 1).documents().collect()
        for df in (docs, docs.repartition(5))
    )

    assert first == second
    word_counts = Counter()
    for row in first:
        word_counts[row.source] += len(row.text.split())
        assert abs(word_counts["a"] / 3 - word_counts["b"]) <= 11
    assert set(word_counts) == {"a", "b"}


def test_handles_edge_case_rows_and_conflicting_columns(without_broadcasts):
    rows = [
        (i, generate_text(i, 20), None, source)
        for i in range(60)
        for source in [[None, "é", "Z", "a"][i % 4]]
    ]
    rows += [
        (70, None, "en", "blank"),
        (71, " ", "en", "a"),
        (72, "x " * 100_000, "en", "long"),
    ]
    rows += [(None, "no id", "en", "a")] * 2 + [rows[0], (0, "same id", None, None)]
    docs = with_conflicting_columns(documents(rows))
    mix = queries.build_standard_mix(docs)
    allocations = mix.shares.select("document.doc_id", "*").collect()
    mixed_df = mix.documents()

    assert_standard_mix(
        allocations,
        [(doc_id, source, len(split_words(text))) for doc_id, text, _, source in rows],
    )
    assert mixed_df.columns == docs.columns
    expected_copies = Counter(
        row.doc_id
        for row in allocations
        if row.size
        for _ in range(row.taken // row.size)
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_copies


def test_empty_input_returns_empty_mix():
    mix = queries.build_standard_mix(documents([]))
    assert mix.shares.collect() == mix.documents().collect() == []
