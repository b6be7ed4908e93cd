"""Finding and redacting personal data, with SQL functions only and without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    greatest,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from offercast.llm.expressions import slice_array, let, prefix_scan
from offercast.llm.pii_candidates import KINDS, with_candidates
from offercast.llm.pii_model import SpanModel


def redact_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """`doc_id`, the `spans` of personal data in its text, and the text as `redacted`, with tags in their place.

    A span is a struct of `start`, exclusive `end` (both in code points), `kind`, `certain` and `probability`.
    Well-formed e-mail and IP addresses, card numbers that pass the Luhn check and international phone numbers are
    certain and always stay. Any other candidate stays if its probability reaches its kind's threshold and no other
    span covers it. Spans that overlap in part all stay, so that nothing of either is left in the text.

    There is one result for each row, also for repeated rows and null ids. Null and empty texts have no spans and
    are returned as they are. Texts of any length are searched whole. Further columns are ignored, and an empty
    table gives an empty one.
    """

    def rated(candidate: Column, probability: Column) -> Column:
        chance = when(candidate["certain"], 1.0).otherwise(probability)
        return candidate.withField("probability", chance).dropFields("features")

    def is_accepted(span: Column) -> Column:
        return span["certain"] | (span["probability"] >= model.threshold(span["kind"]))

    accepted = F.filter(
        zip_with("candidates", model.probabilities("candidates"), rated), is_accepted
    )
    found = with_candidates(docs, "doc_id").withColumn(
        "spans", let(_sort_spans(accepted), _drop_covered_spans)
    )
    redacted = when(size("spans") == 0, col("text")).otherwise(
        _redact(col("text"), col("spans"))
    )
    return found.select("doc_id", "spans", redacted.alias("redacted"))


def format_spans(spans: Column) -> Column:
    """Spans as `kind:start:end`, ordered by kind and then start, and joined by commas."""

    def entry(span: Column) -> Column:
        text = concat_ws(":", span["kind"], span["start"], span["end"]).alias("text")
        return struct(
            array_position(lit(list(KINDS)), span["kind"]), span["start"], text
        )

    return array_join(sort_array(transform(spans, entry))["text"], ",")


def _sort_spans(spans: Column) -> Column:
    """By start; of spans that start together, the longest and then the likeliest comes first."""

    def keyed(span: Column) -> Column:
        return struct(
            span["start"],
            -span["end"],
            ~span["certain"],
            -span["probability"],
            span.alias("span"),
        )

    return sort_array(transform(spans, keyed))["span"]


def _running_max_end(spans: Column) -> Column:
    """Element i is the furthest end of the spans before span i, and the last that of them all."""
    return array_prepend(prefix_scan(spans["end"], greatest), 0)


def _drop_covered_spans(spans: Column) -> Column:
    return let(
        _running_max_end(spans),
        lambda reach: F.filter(
            spans, lambda span, i: span["certain"] | (span["end"] > reach[i])
        ),
    )


def _redact(text: Column, spans: Column) -> Column:
    def pieces(characters: Column) -> Column:
        def gap_and_tag(position: Column, index: Column) -> Column:
            span = get(spans, index)
            gap = slice_array(
                characters, position, coalesce(span["start"], size(characters))
            )
            return concat_ws("", gap, concat(lit("<"), span["kind"], lit(">")))

        return transform(_running_max_end(spans), gap_and_tag)

    return array_join(let(split(text, ""), pieces), "")
