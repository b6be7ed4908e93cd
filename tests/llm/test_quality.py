import math
import random
from collections import Counter
from itertools import pairwise
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from offercast.llm import kneser_ney, queries
from offercast.llm.batches import sum_by_key, iter_text_blocks
from offercast.llm.kneser_ney import Discounts, KneserNey
from offercast.llm.quality import (
    QualityRules,
    drop_low_quality,
    evaluate_quality,
    compute_text_statistics,
)
from offercast.llm.sorted_arrays import pack, unpack
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    documents,
    generate_text,
    read_shared_rows,
    with_conflicting_columns,
    split_words,
)

pytestmark = pytest.mark.usefixtures("spark")


def reference_statistics(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def generate_markov_text(
    seed: int, length: int, branching_factor: int, prefix: str = "w"
) -> str:
    """Generate text from a Markov chain in which each word has a limited set of successors."""
    rng, word_id, words = random.Random(seed), 0, []
    for _ in range(length):
        word_id = (7 * word_id + int(branching_factor ** rng.random())) % 211
        words.append(f"{prefix}{word_id}")
    return " ".join(words)


def reference_log_perplexities(texts: list[str]) -> list[float]:
    """Compute textbook Kneser-Ney log perplexities, holding out each bigram's occurrences in all copies of its text."""
    doc_bigrams = [Counter(pairwise(["<s>", *text.split()])) for text in texts]
    bigram_counts = sum(doc_bigrams, Counter())
    continuation_counts = Counter(word for _, word in bigram_counts)
    bigram_discount, unigram_discount = (
        Discounts.estimate(Counter(counts.values())).of
        for counts in (bigram_counts, continuation_counts)
    )
    uniform_mass = sum(map(unigram_discount, continuation_counts.values())) / max(
        len(continuation_counts), kneser_ney.LEAST_VOCABULARY
    )

    def probability(previous: str, word: str, held_out_count: int) -> float:
        remaining = bigram_counts - Counter({(previous, word): held_out_count})
        continuation_count = sum(second == word for _, second in remaining)
        backoff_prob = (
            continuation_count - unigram_discount(continuation_count) + uniform_mass
        ) / len(bigram_counts)
        successor_counts = [
            count for (first, _), count in remaining.items() if first == previous
        ]
        bigram_count = remaining[previous, word]
        return (
            (
                bigram_count
                - bigram_discount(bigram_count)
                + sum(map(bigram_discount, successor_counts)) * backoff_prob
            )
            / sum(successor_counts)
            if successor_counts
            else backoff_prob
        )

    return [
        -sum(
            n * math.log(probability(*bigram, n * copies))
            for bigram, n in counts.items()
        )
        / counts.total()
        for counts, copies in zip(doc_bigrams, map(texts.count, texts), strict=True)
    ]


def test_statistics_match_reference_and_high_quality_docs_are_kept_on_shared_data(
    spark, data_dir
):
    results = {
        row.doc_id: row for row in queries.quality_verdicts(spark, data_dir).collect()
    }
    stats_by_id = {
        row["doc_id"]: reference_statistics(row["text"])
        for row in read_shared_rows(data_dir)
    }
    expected = [
        (doc_id, *stats, stats[0] < 10 or 5 * stats[-1] > stats[0])
        for doc_id, stats in stats_by_id.items()
    ]
    assert_same_rows((row[:7] for row in results.values()), expected)
    assert not any(row.kept and row.base_failed for row in results.values())

    labeled_rows = [
        (row["quality"], results[row["doc_id"]])
        for row in read_shared_rows(data_dir, "labels")
    ]
    keep_rates = [
        np.mean(
            [
                row.kept
                for quality, row in labeled_rows
                if quality == label and not row.base_failed
            ]
        )
        for label in (0, 1)
    ]
    assert keep_rates[0] < 0.8
    assert keep_rates[1] > 0.99


@pytest.mark.parametrize(
    ("shards", "broadcast_bigrams", "batch_rows"), [(1, 0, "100"), (5, 40, "2")]
)
def test_perplexities_match_reference_regardless_of_sharding(
    configure, shards, broadcast_bigrams, batch_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})
    texts = [generate_markov_text(seed, 40, 5) for seed in range(15)] + [
        generate_text(0, 12),
        "alone",
    ]
    ids = [-(2**63), *range(len(texts) - 2), 2**63 - 1]
    model = KneserNey.fit(
        documents(zip(ids, texts, strict=True)).coalesce(1), shards, broadcast_bigrams
    )
    assert_same_rows(
        model.log_perplexities(),
        zip(ids, reference_log_perplexities(texts), strict=True),
        tolerance=1e-4,
    )


@pytest.mark.parametrize(("shards", "broadcast_words"), [(3, 0), (7, 60)])
def test_perplexities_match_reference_when_vocabulary_exceeds_broadcast_limit(
    monkeypatch, shards, broadcast_words
):
    monkeypatch.setattr(kneser_ney, "LEAST_VOCABULARY", 10)
    texts = [generate_markov_text(seed, 40, 5) for seed in range(15)] + [
        generate_text(0, 12),
        "alone",
    ]
    model = KneserNey.fit(
        documents(enumerate(texts)), shards, broadcast_words=broadcast_words
    )
    assert model.layout.ranked <= 1 + broadcast_words
    assert_same_rows(
        model.log_perplexities(),
        enumerate(reference_log_perplexities(texts)),
        tolerance=1e-4,
    )


def test_words_with_colliding_hash_prefixes_are_counted_separately():
    words = np.array([f"x{i}" for i in range(300_000)])
    hashes = (
        next(iter_text_blocks([pa.record_batch({"text": [" ".join(words)]})]))
        .words()
        .hashes
    )
    order = np.argsort(hashes)
    min_gap_idx = np.argmin(np.diff(hashes[order]))
    common_idx, rare_idx = order[min_gap_idx : min_gap_idx + 2]
    assert hashes[common_idx] >> 32 == hashes[rare_idx] >> 32

    texts = [
        f"the {words[common_idx]} {generate_markov_text(seed, 10, 5)}"
        for seed in range(8)
    ] + [f"the {words[rare_idx]}"]
    model = KneserNey.fit(documents(enumerate(texts)), shards=2)
    assert_same_rows(
        model.log_perplexities(),
        enumerate(reference_log_perplexities(texts)),
        tolerance=1e-4,
    )


def test_holds_out_all_exact_duplicates_including_null_id_rows(without_broadcasts):
    texts = [generate_markov_text(seed, 40, 5) for seed in [*range(12), 0, 0, 1]] + [
        generate_text(0, 12)
    ] * 9
    docs = documents([*enumerate(texts), (None, texts[2])])
    expected = reference_log_perplexities([*texts, texts[2]])[:-1]
    model = KneserNey.fit(docs, shards=3, broadcast_bigrams=40, broadcast_words=60)
    assert_same_rows(model.log_perplexities(), enumerate(expected), tolerance=1e-4)


@pytest.mark.parametrize(
    ("held", "sent"), [(100, [1, 1, 1, 1, 2, 5]), (2, [1, 1, 1, 1, 1, 1, 2, 3])]
)
def test_task_preaggregates_word_counts_until_buffer_is_full(monkeypatch, held, sent):
    monkeypatch.setattr(kneser_ney, "_WORDS_PER_COUNT", held)
    texts = ["a A b c", None, "", "d", "e", "a a a b f"]
    batches = [
        pa.record_batch({"text": pa.array([text], pa.string())}) for text in texts
    ]
    _, counts = unpack(
        pa.Table.from_batches(kneser_ney._count_words(batches, shards=3)), amounts=1
    )
    assert sorted(counts) == sent


def test_counts_each_word_once_with_duplicate_ids_and_empty_rows():
    texts = ["a b a b once", "a b only", "single words alone", "b a nameless"]
    model = KneserNey.fit(
        documents([*zip([1, 1, 2, None], texts, strict=True), (3, None), (4, "")]),
        shards=3,
    )
    first, second, third, _ = reference_log_perplexities(texts)
    assert_same_rows(
        model.log_perplexities(),
        [(1, (5 * first + 3 * second) / 8), (2, third)],
        tolerance=1e-4,
    )


def test_aggregates_neighbour_counts_without_extra_shuffle(monkeypatch):
    monkeypatch.setattr(
        kneser_ney, "merge_shards", merge_spy := Mock(wraps=kneser_ney.merge_shards)
    )
    texts = ["a b a b once", "a b only", "single words alone", "b a nameless"]
    docs = documents([*zip([1, 1, 2, None], texts, strict=True), (3, None), (4, "")])
    model = KneserNey.fit(docs, shards=5, broadcast_words=2)

    first, second, third, _ = reference_log_perplexities(texts)
    assert_same_rows(
        model.log_perplexities(),
        [(1, (5 * first + 3 * second) / 8), (2, third)],
        tolerance=1e-4,
    )
    assert [call.kwargs["amounts"] for call in merge_spy.call_args_list] == [1]
    assert unpack(model.rare_words.toArrow(), amounts=5)[0].min() >= model.layout.ranked


def test_discounts_match_chen_goodman_estimates():
    assert Discounts.estimate(
        Counter({1: 60, 2: 20, 3: 10, 4: 5})
    ).amounts == pytest.approx([0, 0.6, 1.1, 1.8])
    assert Discounts.estimate(Counter()).amounts == pytest.approx([0, 0.5, 1, 1.5])


def test_applies_lower_and_upper_perplexity_bounds_per_language():
    rows = [(seed, generate_markov_text(seed, 120, 12), "plain") for seed in range(150)]
    rows += [
        (seed, generate_markov_text(seed, 120, 200, "v"), "rich")
        for seed in range(200, 350)
    ]
    boilerplate = [(seed, generate_text(0, 120), "plain") for seed in range(400, 440)]
    outliers = [
        (500, generate_text(1, 120), "plain"),
        (501, generate_markov_text(501, 120, 200, "v"), "plain"),
    ]
    result_df = evaluate_quality(
        documents(rows + boilerplate + outliers), QualityRules(max_repeat_percent=100)
    )
    assert {row.doc_id for row in result_df.filter("not kept").collect()} == {
        row[0] for row in boilerplate + outliers
    }


def test_rejects_duplicated_junk_and_keeps_duplicated_valid_text():
    # The junk is synthetic: random words, either duplicated exactly or used as a template with four variable fields.
    valid_texts = [
        generate_markov_text(seed, 120, 200) for seed in [*range(150), 0, *[1] * 30]
    ]
    duplicated_junk = [generate_text(0, 120)] * 2 + [generate_text(1, 120)] * 30
    templated_junk = [
        " ".join(f"{generate_text(2 + field, 29)} n{i}-{field}" for field in range(4))
        for i in range(40)
    ]
    rows = sorted(
        evaluate_quality(
            documents(enumerate(valid_texts + duplicated_junk + templated_junk))
        ).collect()
    )

    assert not any(row.base_failed for row in rows)
    assert [row.doc_id for row in rows if row.kept] == list(range(len(valid_texts)))
    assert all(
        row.perplexity > row.max_perplexity
        for row in rows[len(valid_texts) : -len(templated_junk)]
    )
    assert all(
        row.perplexity < row.min_perplexity for row in rows[-len(templated_junk) :]
    )


def test_handles_edge_case_rows_and_conflicting_columns(without_broadcasts):
    invalid_rows = [
        (1, None),
        (2, ""),
        (3, " \v\f\r\n"),
        (4, "é 😀 <#>\n\n \né 😀 <#>"),
        (None, "a b c d e " * 9),
    ]
    valid_rows = [
        (5, generate_text(5, 150_000)),
        (6, generate_text(6, 30) + "x" * 300_000),
        *[(7, generate_text(7, 30)), (None, generate_text(8, 30))] * 2,
    ]
    docs = with_conflicting_columns(
        documents((*row, None) for row in invalid_rows + valid_rows)
    )
    filtered_df = drop_low_quality(docs)

    stats_df = compute_text_statistics(docs).drop("text_hash", "lang")
    assert_same_rows(
        stats_df,
        [
            (doc_id, *reference_statistics(text))
            for doc_id, text in invalid_rows + valid_rows
        ],
    )
    assert filtered_df.columns == docs.columns
    assert_same_rows(filtered_df.select("doc_id", "text"), valid_rows)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_keeps_no_documents_when_corpus_has_no_words(rows):
    assert [row.kept for row in evaluate_quality(documents(rows)).collect()] == [
        False
    ] * len(rows)


def test_sorted_arrays_round_trip_through_pack_and_unpack():
    keys = np.array(
        sorted({0, 127, 128, 2**64 - 1, *(3**power for power in range(40))}), np.uint64
    )
    values = np.arange(len(keys)) ** 9
    packed = pa.Table.from_batches(
        [pack(4, keys, values, values[::-1]), pack(3, keys[:0], values[:0], values[:0])]
    )
    assert all(
        map(
            np.array_equal, sum_by_key(*unpack(packed, 2)), (keys, values, values[::-1])
        )
    )
