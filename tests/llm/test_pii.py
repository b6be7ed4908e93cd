"""All addresses, numbers and credentials in this module are synthetic test data."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from offercast.llm import queries
from offercast.llm.pii import format_spans, redact_personal_data
from offercast.llm.pii_examples import generate_synthetic_examples
from offercast.llm.pii_model import SpanModel, find_lowest_threshold, fit_platt_scaling
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, read_shared_rows, with_conflicting_columns


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def is_card(value: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(value)[::-1])
    )
    return 13 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def certain_spans(text: str) -> str:
    matches = (
        (kind, m)
        for kind, (pattern, is_valid) in FORMATS.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    )
    return ",".join(f"{kind}:{match.start()}:{match.end()}" for kind, match in matches)


@pytest.fixture(scope="module")
def model(spark) -> SpanModel:
    return SpanModel.fit(generate_synthetic_examples(spark))


def test_detects_rule_based_spans_and_ignores_plain_prose_in_shared_data(
    spark, data_dir
):
    texts = {row["doc_id"]: row["text"] for row in read_shared_rows(data_dir)}
    results = queries.personal_data(spark, data_dir).collect()

    assert len(results) == len(texts)
    for doc_id, *counts, digest, spans in results:
        expected = certain_spans(texts[doc_id])
        assert (counts, digest) == (
            list(map(expected.count, FORMATS)),
            hashlib.sha256(expected.encode()).hexdigest(),
        )
        assert set(filter(None, expected.split(","))) <= set(spans.split(","))
        assert bool(spans) == bool(
            re.search(
                r"@|[0-9]{4}|([0-9]+\.){3}|AKIA|token = |password=", texts[doc_id]
            )
        )


def test_rule_based_spans_match_reference_regexes_on_random_text(model):
    fragments = [
        "a",
        "b.c",
        "@",
        "@d.e",
        ".",
        "-",
        "_",
        " ",
        "+",
        "(",
        ")",
        "\n",
        "😀",
        "é",
        "0",
        "7",
        "255",
        "256",
        "1.2",
    ]
    fragments += ["4111111111111111", "4111 1111", "+1 202 555", "007.", "10.0."]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(1500)]
    redacted_df = redact_personal_data(documents(enumerate(texts)), model)
    certain_spans_col = format_spans(F.filter("spans", lambda span: span["certain"]))
    assert_same_rows(
        redacted_df.select("doc_id", certain_spans_col),
        enumerate(map(certain_spans, texts)),
    )


def test_classifies_ambiguous_candidates_by_context_and_format(model):
    redactions = {
        "😀 write to ann [at] example [dot] org now": "😀 write to <email> now",
        "reach us on (202) 555-0143 or bo@example.com.": "reach us on <phone> or <email>.",
        "+1 (202) 555-0143 4111111111111111 both": "<phone> <card> both",
        "phone: 2025550143": "phone: <phone>",
        'token = "9d3077bffb4cab44ba5549eeb93e1508834a91df"': 'token = "<secret>"',
        "password=hunter2024": "password=<secret>",
    }
    non_pii_texts = [
        "order 2025550143",
        "commit 9d3077bffb4cab44ba5549eeb93e1508834a91df",
        "on 2024-03-15 at 12:30:45",
    ]
    cases = [
        *redactions.items(),
        *(
            (text, text)
            for text in [*non_pii_texts, "password=<password>", "version 2.0"]
        ),
    ]
    redacted_df = redact_personal_data(
        documents((i, text) for i, (text, _) in enumerate(cases)), model
    )
    assert_same_rows(
        redacted_df.select("doc_id", "redacted"),
        [(i, expected) for i, (_, expected) in enumerate(cases)],
    )


def test_precision_and_recall_on_held_out_examples(spark, model):
    examples = generate_synthetic_examples(spark, rows=2_000, seed=1).collect()
    results = redact_personal_data(
        documents((i, row.text) for i, row in enumerate(examples)), model
    ).collect()
    true_spans = {
        (i, span.start, span.end)
        for i, row in enumerate(examples)
        for span in row.spans
    }
    detected_spans = {
        (row.doc_id, span.start, span.end): span.certain
        for row in results
        for span in row.spans
    }
    model_spans = {
        span for span, is_certain in detected_spans.items() if not is_certain
    }

    assert len(true_spans & model_spans) >= 0.95 * len(model_spans)
    assert len(true_spans & set(detected_spans)) >= 0.95 * len(true_spans)


def test_handles_edge_case_rows_and_conflicting_columns(model):
    repetitive_text = "a" * 200_000 + " @ " + "1 " * 100_000
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, repetitive_text, repetitive_text),
        (4, "é a@b.co " * 5_000, "é <email> " * 5_000),
    ]
    rows += [
        (None, "a@b" + ".c" * 20_000, "<email>"),
        (5, "10.0.0.1", "<ip>"),
        (5, "10.0.0.1", "<ip>"),
    ]
    redacted_df = redact_personal_data(
        with_conflicting_columns(documents(row[:2] for row in rows)), model
    )

    assert_same_rows(
        redacted_df.select("doc_id", "redacted"),
        [(doc_id, expected) for doc_id, _, expected in rows],
    )
    assert redact_personal_data(documents([]), model).collect() == []


def test_plan_has_no_shuffle_or_python_udf(spark, data_dir, model, capsys):
    redact_personal_data(
        queries.read_table(spark, data_dir, "documents"), model
    ).explain()
    assert not re.search("Exchange|Python|Arrow|UDF", capsys.readouterr().out)


def test_platt_scaling_recovers_sigmoid_and_thresholds_meet_target_precision():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=20_000)
    labels = (rng.random(20_000) < 1 / (1 + np.exp(1 - 3 * margins))).astype(int)
    assert fit_platt_scaling(margins, labels) == pytest.approx((3, -1), abs=0.15)

    probabilities = np.array([0.4, 0.6, 0.7, 0.9])
    assert find_lowest_threshold(probabilities, np.array([0, 1, 1, 1]), 0.9) == 0.5
    assert find_lowest_threshold(probabilities, np.array([1, 0, 1, 1]), 0.9) == 0.7
    assert find_lowest_threshold(probabilities, np.array([1, 1, 1, 0]), 0.9) > 1
