import random
from itertools import combinations

import numpy as np
import pytest

from offercast.llm import queries
from offercast.llm.components import connected_components
from offercast.llm.near_duplicates import (
    TensoredBands,
    drop_near_duplicates,
    find_near_duplicates,
)
from offercast.llm.shingles import SimilarityConfig, find_cross_group_candidates
from tests.comparing import assert_same_rows, assert_same_table
from tests.llm.corpora import (
    ascii_lower,
    documents,
    run_reference_sql,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.samples import table

pytestmark = pytest.mark.usefixtures("spark")


def shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words(ascii_lower(text))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def find_similar_pairs(texts: list, width: int) -> set[tuple[int, int]]:
    shingle_sets = enumerate(shingles(text, width) for text in texts)
    return {
        (i, j)
        for (i, a), (j, b) in combinations(shingle_sets, 2)
        if a and 100 * len(a & b) >= 80 * len(a | b)
    }


def reference_connected_components(nodes, edges) -> dict[int, int]:
    labels = {node: node for node in nodes}
    for left, right in edges:
        low, high = sorted((labels[left], labels[right]))
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def generate_variants(count: int, max_edits: int) -> list[str]:
    rng, texts = random.Random(0), []
    for _ in range(count):
        words = generate_text(1, 60).split()[: rng.randint(52, 60)]
        for _ in range(rng.randint(0, max_edits)):
            words[rng.randrange(0, len(words), 3)] = rng.choice(["x", "y"])
        texts.append(" ".join(words))
    return texts


def test_near_duplicates_match_reference_sql_on_shared_data(spark, data_dir):
    assert_same_table(
        queries.near_duplicates(spark, data_dir),
        run_reference_sql("near_duplicates", data_dir),
    )


def test_dense_clusters_chains_and_edge_cases_match_brute_force():
    chain_words = generate_text(2, 200).split()
    long_text = generate_text(3, 60_000)
    texts = generate_variants(120, 7) + [
        " ".join(chain_words[start : start + 50]) for start in range(150, 0, -4)
    ]
    texts += [
        None,
        "",
        " \n",
        "word",
        "WORD\t",
        "É",
        "é",
        "a b c d e",
        "a b c d e f",
        "a b c x",
        long_text,
        long_text + " end",
    ]
    component_ids = reference_connected_components(
        range(len(texts)), find_similar_pairs(texts, 2)
    )

    result_df = find_near_duplicates(
        documents(enumerate(texts)), SimilarityConfig(width=2)
    )
    expected = [
        (i, len(shingles(text, 2)), component_ids[i], component_ids[i] == i)
        for i, text in enumerate(texts)
    ]
    assert_same_rows(
        result_df.select("doc_id", "n_shingles", "component_id", "kept"), expected
    )


def test_prefix_filtering_finds_all_similar_pairs_and_ignores_boilerplate():
    texts = generate_variants(60, 6) + [
        f"{generate_text(4, 50)} {generate_text(100 + i, 12)}" for i in range(40)
    ]
    docs = table(
        "doc_id bigint, group bigint, text string",
        [(i, i // 4, text) for i, text in enumerate(texts)],
    )
    pairs = [
        tuple(sorted(pair))
        for pair in find_cross_group_candidates(
            docs, SimilarityConfig(width=2)
        ).collect()
    ]

    assert set(pairs) >= {
        (i, j) for i, j in find_similar_pairs(texts, 2) if i // 4 != j // 4
    }
    assert len(pairs) == len(set(pairs))
    assert all(i // 4 != j // 4 and j < 60 for i, j in pairs)


def test_deduplicates_repeated_ids_and_keeps_all_null_id_rows(without_broadcasts):
    text = generate_text(5, 80)
    other_text = generate_text(6, 80)
    rows = [
        (1, text),
        (1, text),
        (2, text + " end"),
        (3, other_text),
        (3, "short"),
        (4, None),
        (None, text),
        (None, text),
    ]
    docs = with_conflicting_columns(documents(rows))
    deduped_df = drop_near_duplicates(docs)

    assert deduped_df.columns == docs.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [(1, text), (3, other_text), (4, None), (None, text), (None, text)],
    )


def test_empty_input_returns_no_rows():
    assert find_near_duplicates(documents([])).collect() == []


def test_contraction_finds_components_of_chain_and_star_graphs(as_if_large):
    edges = (
        [(i, i + 1) for i in range(25)]
        + [(500, i) for i in range(100, 115)]
        + [(-7, 2**62), (2**62, -7)]
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert_same_rows(
        connected_components(table("left bigint, right bigint", edges)),
        expected.items(),
    )


def test_lsh_miss_rate_matches_predicted_probability():
    bands = TensoredBands(collections=8)
    num_pairs = 2_000
    hashes = np.random.default_rng(0).integers(
        1 << 64, size=(num_pairs, 100), dtype=np.uint64
    )
    left_keys, right_keys = (
        bands.half_keys(part.ravel(), np.arange(num_pairs) * 80)
        for part in (hashes[:, :80], hashes[:, 20:])
    )

    assert ((left_keys == right_keys).sum(axis=1) < 2).mean() == pytest.approx(
        bands.miss_chance(0.6), abs=0.04
    )
    assert TensoredBands().miss_chance(0.8) < 2e-5
