"""Filter out documents that are too short, too repetitive, or outside the perplexity range for their language."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, lit, percentile, try_divide

from offercast.llm.batches import (
    WordHashes,
    boundaries,
    frugally,
    map_batches,
    iter_text_blocks,
)
from offercast.llm.expressions import text_hash
from offercast.llm.kneser_ney import WORDS_PER_SHARD, KneserNey
from offercast.llm.relations import filter_documents
from offercast.sizing import prepare_lookup_table
from offercast.sources.folders import stage

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

_STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
# ASCII whitespace and UTF-8 continuation bytes.
_UNCOUNTED_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    A language's baseline perplexity is its `usual_quantile` quantile. This is set above the median because near
    duplicates are easy to predict and may make up half of a corpus. The accepted range is `baseline ** lower_power`
    to `baseline ** upper_power`. Text above the range is atypical of the language. Since a few unusual words are
    weak evidence, the upper bound is smoothed as if the document had `prior_words` extra words at the baseline
    perplexity. Text below the range is formulaic and highly predictable.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    usual_quantile: float = 0.75
    lower_power: float = 0.2
    upper_power: float = 1.1
    prior_words: int = 150


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `text_hash`, `lang` and five counts for each row. Words are split on ASCII whitespace.

    The counts are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines` (non-blank lines that
    duplicate an earlier line) and `n_repeat_words` (words covered by a 5-gram that repeats within the text).
    """
    texts = docs.select(
        col("doc_id").cast("long"), text_hash(), col("lang").cast("string"), "text"
    )
    schema = "doc_id long, text_hash long, lang string, " + ", ".join(
        f"{name} long" for name in _STATISTIC_COLUMNS
    )
    return map_batches(texts, _compute_batch_statistics, schema)


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate each document against the quality rules.

    Returns the columns of `compute_text_statistics` plus `base_failed`, `kept`, `perplexity` and the per-row bounds
    `min_perplexity` and `max_perplexity`.

    A document fails the base rules if it is too short or repetitive. It is kept if it passes them and its perplexity
    is within bounds. The model is trained on all texts. Each language's baseline is computed, at a resolution of
    0.001 nats, from its distinct texts that pass the base rules. A text and its exact duplicates are held out when
    it is scored.

    The output has one row per input row. Null and empty texts have no words and fail. Texts are never truncated.
    A null language gets its own baseline. Rows that share an id get the combined perplexity of their texts. Rows
    with a null id get a null perplexity and are evaluated on the base rules only. Extra columns are ignored, and
    empty input produces empty output.
    """
    with frugally(docs.sparkSession):
        statistics = stage(compute_text_statistics(docs))
    n_words = col("n_words")
    n_shards = 1 + (statistics.agg(F.sum(n_words)).first()[0] or 0) // WORDS_PER_SHARD
    model = KneserNey.fit(docs, n_shards)
    scores = model.log_perplexities()
    model.resident.destroy()

    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    scored = stage(
        statistics.join(scores, "doc_id", "left").withColumn("base_failed", base_failed)
    )
    baselines = prepare_lookup_table(
        _compute_perplexity_baselines(
            scored.filter(~col("base_failed")), rules.usual_quantile
        )
    )

    upper_power = 1 + (rules.upper_power - 1) * try_divide(
        n_words + rules.prior_words, n_words
    )
    lower_bound = exp(col("usual") * rules.lower_power)
    upper_bound = exp(col("usual") * upper_power)
    perplexity = exp("log_perplexity")
    return scored.join(
        baselines, col("lang").eqNullSafe(col("language")), "left"
    ).select(
        "doc_id",
        *_STATISTIC_COLUMNS,
        "base_failed",
        (
            ~col("base_failed")
            & coalesce(perplexity.between(lower_bound, upper_bound), lit(True))
        ).alias("kept"),
        perplexity.alias("perplexity"),
        lower_bound.alias("min_perplexity"),
        upper_bound.alias("max_perplexity"),
        "lang",
        "text_hash",
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, preserving all input columns."""
    return filter_documents(
        docs, evaluate_quality(docs, rules).filter(~col("kept")), keep=False
    )


def _compute_perplexity_baselines(scored: DataFrame, quantile: float) -> DataFrame:
    """Compute a log-perplexity quantile per `language`. Rounding limits the size of each task's partial histogram."""
    texts = scored.select(
        col("lang").alias("language"),
        F.round("log_perplexity", 3).alias("level"),
        "text_hash",
    )
    return (
        texts.distinct()
        .groupBy("language")
        .agg(percentile("level", quantile).alias("usual"))
    )


def _compute_batch_statistics(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        words, texts = block.words(), block.texts()
        counts = (
            words.counts,
            [len(text.translate(None, _UNCOUNTED_BYTES)) for text in texts],
            [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
            [_count_duplicate_lines(text) for text in texts],
            _count_repeated_words(words),
        )
        passthrough = block.rows.drop_columns("text")
        yield pa.record_batch(
            [*passthrough.columns, *counts],
            [*passthrough.column_names, *_STATISTIC_COLUMNS],
        )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: WordHashes) -> np.ndarray:
    ngram_hashes, starts = words.windows(REPEAT_WINDOW)
    ngram_hashes += np.repeat(
        np.arange(len(words.counts), dtype=np.uint64), words.counts
    )[starts]
    order = np.argsort(ngram_hashes)
    duplicates = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    is_repeated = np.zeros(len(words.hashes), bool)
    is_repeated[
        starts[order[np.append(duplicates, duplicates + 1)], None]
        + np.arange(REPEAT_WINDOW)
    ] = True
    return np.diff(boundaries(is_repeated)[boundaries(words.counts)])
