"""Finding licence notices through a positional index of their rarest words, with SQL functions only."""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_intersect,
    array_join,
    array_max,
    array_remove,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    exists,
    explode,
    flatten,
    forall,
    get,
    greatest,
    inline,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from offercast.llm.expressions import ascii_lower, constant, indices, let, text_or_empty
from offercast.llm.license_templates import FAMILY_PHRASES, TEMPLATES, LicenseTemplate
from offercast.sources.folders import stage

MIN_INDEXED_WORDS = 6

# The separators are listed one by one: Java looks those up in a table, but tests ranges by a chain of calls.
_WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
_POSTINGS_SCHEMA = "array<struct<term:string,template:int,label:string,place:int,weight:double,key:boolean,n_keys:int>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    families: Mapping[str, str] = FAMILY_PHRASES,
    min_score: float = 0.6,
    slack: int = 4,
) -> DataFrame:
    """Label each document with the licences whose notices it contains, even if slightly reworded.

    The index holds, for each template, the half of its words with the highest IDF in this corpus. Every occurrence
    of such a word in a document votes for the offset at which the template would start. Votes within `slack` words
    of each other form a match, whose score is the share of the template's indexed IDF that they cover. It counts
    from `min_score` on, and only if all key phrases stand word for word near the same offset. The texts are read
    once. All count towards the IDF, but places are noted only in those that have every word of some template's key
    phrases or of a phrase of `families`, as no other can get a label.

    Returns `doc_id`, `n_words`, `mentions` (structs of `word` and `label` for each place of a phrase of `families`),
    `matches` (`label`, `word` and `score` of the best and then earliest match of each label), the sorted `labels` of
    both, and the highest `score`, or 0. Words are runs of ASCII letters, digits and non-ASCII characters, with A to
    Z lowered, and count from 0. There is one result for each row, also for repeated rows and null ids. A null text
    is empty, and texts of any length are scanned whole. Further columns are ignored, and an empty table gives an
    empty one. Only votes and results are shuffled; what is broadcast depends on the templates alone.
    """
    words = regexp_extract_all(ascii_lower(text_or_empty()), lit(_WORD_PATTERN), 0)
    vocabulary = {word for template in templates for word in _tokenize(template.text)}
    family_of = {
        " ".join(_tokenize(phrase)): label for phrase, label in families.items()
    }
    mandatory = [
        *map(_normalize_key_phrases, templates),
        *({phrase} for phrase in family_of),
    ]
    terms = vocabulary.union(*mandatory)

    def summary(bound: Column) -> Column:
        def fields(present: Column) -> Column:
            hits = when(
                _may_match(present, mandatory), _find_term_occurrences(bound, terms)
            ).otherwise(array())
            return struct(
                size(bound).cast("long").alias("n_words"),
                present.alias("present"),
                hits.alias("hits"),
            )

        return array(
            let(
                array_intersect(
                    bound, constant(_distinct_words(terms), "array<string>")
                ),
                fields,
            )
        )

    # The row numbers are stored with the hits, so they stay the same if a later task is repeated.
    found = stage(
        docs.select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            inline(let(words, summary)),
        )
    )
    idf = _compute_idf(found, col("present"), vocabulary)
    postings = [
        posting
        for number, template in enumerate(templates)
        for posting in _build_postings(number, template, idf)
    ]
    index = docs.sparkSession.range(1, numPartitions=1).select(
        inline(constant(postings, _POSTINGS_SCHEMA))
    )
    votes = found.select("row", inline("hits")).join(broadcast(index), "term")

    def mention(hit: Column) -> Column:
        return hit.withField(
            "label", constant(family_of, "map<string,string>")[hit["term"]]
        ).dropFields("term")

    mentions = F.filter(
        transform("hits", mention), lambda place: place["label"].isNotNull()
    )
    mentioned = found.select("row", "doc_id", "n_words", mentions.alias("mentions"))
    results = mentioned.join(
        _find_best_matches(votes, min_score, slack), "row", "left"
    ).select(
        "doc_id", "n_words", "mentions", coalesce("matches", array()).alias("matches")
    )
    labels = sort_array(array_union("mentions.label", "matches.label"))
    return results.withColumns(
        {"labels": labels, "score": coalesce(array_max("matches.score"), lit(0.0))}
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.encode().lower().decode())


def _distinct_words(terms: Iterable[str]) -> list[str]:
    return sorted({word for term in terms for word in term.split(" ")})


def _normalize_key_phrases(template: LicenseTemplate) -> set[str]:
    return {
        " ".join(_tokenize(phrase))
        for phrase in template.key_phrases or [template.text]
    }


def _may_match(present: Column, mandatory: Iterable[set[str]]) -> Column:
    """Whether all words of one of the sets of phrases are present."""
    choices = constant(
        [_distinct_words(phrases) for phrases in mandatory], "array<array<string>>"
    )
    return exists(
        choices,
        lambda needed: forall(needed, lambda word: array_contains(present, word)),
    )


def _compute_idf(
    docs: DataFrame, present: Column, vocabulary: set[str]
) -> dict[str, float]:
    """The smoothed IDF of each word of the vocabulary, from the distinct words that are present in each document."""
    # Every document also reports the empty word, whose count is then the number of documents.
    holders = dict(
        docs.select(explode(array_append(present, "")).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: 1 + math.log((1 + holders.get("", 0)) / (1 + holders.get(word, 0)))
        for word in vocabulary
    }


def _build_postings(
    number: int, template: LicenseTemplate, idf: Mapping[str, float]
) -> Iterator[dict]:
    """The places in a template of its rarest words, which share a weight of 1, and of its key phrases."""
    words = _tokenize(template.text)
    phrases = _normalize_key_phrases(template)
    owner = {"template": number, "label": template.label, "n_keys": len(phrases)}

    rarest = sorted(enumerate(words), key=lambda entry: -idf[entry[1]])[
        : max(MIN_INDEXED_WORDS, len(words) // 2)
    ]
    total = sum(idf[word] for _, word in rarest)
    for place, word in rarest:
        yield owner | {
            "term": word,
            "place": place,
            "weight": idf[word] / total,
            "key": False,
        }
    for phrase in sorted(phrases):
        before, found, _ = f" {' '.join(words)} ".partition(f" {phrase} ")
        if not (phrase and found):
            raise ValueError(
                f"the template of {template.label} lacks its key phrase {phrase!r}"
            )
        yield owner | {
            "term": phrase,
            "place": before.count(" "),
            "weight": 0.0,
            "key": True,
        }


def _find_term_occurrences(words: Column, terms: Iterable[str]) -> Column:
    """Structs of `word` and `term` for every place at which one of the terms, each of one or more words, starts."""
    by_first_word = defaultdict(list)
    for term in sorted(terms):
        by_first_word[term.split(" ")[0]].append(term.split(" "))
    continuations = constant(by_first_word, "map<string,array<array<string>>>")

    def starting_at(start: Column) -> Column:
        def stands_here(term: Column) -> Column:
            return term == transform(term, lambda _, step: get(words, start + step))

        standing = F.filter(continuations[words[start]], stands_here)
        return transform(
            standing,
            lambda term: struct(
                start.alias("word"), array_join(term, " ").alias("term")
            ),
        )

    return flatten(
        transform(
            F.filter(indices(words), lambda i: words[i].isin(*by_first_word)),
            starting_at,
        )
    )


def _find_best_matches(votes: DataFrame, min_score: float, slack: int) -> DataFrame:
    """Intersect the postings by relative position, and keep each row's best verified match of each label."""
    aligned = votes.withColumn("offset", col("word") - col("place"))
    by_offset = Window.partitionBy("row", "template").orderBy("offset")
    met = collect_set(struct("key", "weight", "place", "term")).over(
        by_offset.rangeBetween(-slack, slack)
    )
    exact = count("*").over(by_offset.rangeBetween(0, 0))
    gathered = aligned.withColumns({"met": sort_array(met), "exact": exact})

    score = F.round(
        aggregate("met.weight", lit(0.0), lambda total, weight: total + weight), 6
    )
    has_keys = size(array_remove("met.key", False)) == col("n_keys")
    verified = gathered.withColumn("score", score).filter(
        has_keys & (col("score") >= min_score)
    )
    start = greatest(max_by("offset", struct("score", "exact", -col("offset"))), lit(0))
    best = verified.groupBy("row", "label").agg(
        start.alias("word"), F.max("score").alias("score")
    )
    return best.groupBy("row").agg(
        sort_array(collect_list(struct("label", "word", "score"))).alias("matches")
    )
