import math
import re

import pytest

from offercast.llm import licenses, queries
from offercast.llm.license_templates import FAMILY_PHRASES, TEMPLATES, LicenseTemplate
from offercast.llm.licenses import scan_licenses
from offercast.sources.folders import stage
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    ascii_lower,
    documents,
    generate_text,
    read_shared_rows,
    with_conflicting_columns,
)

pytestmark = pytest.mark.usefixtures("spark")

MIT_NOTICE = TEMPLATES[1].text


def test_license_mentions_match_python_reference(spark, data_dir):
    expected = []
    for row in read_shared_rows(data_dir):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(row["text"]))
        phrases = [(phrase.split(), label) for phrase, label in FAMILY_PHRASES.items()]
        mentions = {
            i: label
            for i in range(len(words))
            for tokens, label in phrases
            if words[i : i + len(tokens)] == tokens
        }
        position_bounds = min(mentions, default=None), max(mentions, default=None)
        expected.append(
            (
                row["doc_id"],
                len(words),
                len(mentions),
                *position_bounds,
                ",".join(sorted(set(mentions.values()))),
            )
        )

    results = queries.license_labels(spark, data_dir).collect()
    assert_same_rows((row[:6] for row in results), expected)
    assert all(
        set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))
        for row in results
    )
    assert all(
        0 <= row.score <= 1 and bool(row.score) == bool(row.labels) for row in results
    )


def test_each_template_matches_only_its_own_license():
    texts = [
        f"{generate_text(i, 7)} {template.text} {generate_text(i, 3)}"
        for i, template in enumerate(TEMPLATES)
    ]
    result = (
        scan_licenses(documents(enumerate(texts))).select("doc_id", "matches").collect()
    )
    assert_same_rows(
        result,
        [(i, [(template.label, 7, 1.0)]) for i, template in enumerate(TEMPLATES)],
    )


def test_matching_allows_rewording_but_requires_word_order_and_key_phrases():
    cases = [
        (
            MIT_NOTICE.replace("any person", "each and every person")
            .replace("merge, ", "")
            .replace(" ", "\n * "),
            True,
        ),
        (MIT_NOTICE.replace("free of charge", "for a fee"), False),
        (" ".join(MIT_NOTICE.split()[::-1]), False),
        (MIT_NOTICE.replace(", ", f" {generate_text(0, 12)} "), False),
        (
            "Permission is hereby granted, free of charge, "
            + generate_text(0, 20)
            + " without restriction",
            False,
        ),
    ]
    result = scan_licenses(documents((i, text) for i, (text, _) in enumerate(cases)))
    assert_same_rows(
        result.select("doc_id", "labels"),
        [(i, ["mit"] * is_match) for i, (_, is_match) in enumerate(cases)],
    )


def test_handles_edge_cases_and_conflicting_columns():
    rows = [
        (1, None, 0, []),
        (2, "", 0, []),
        (3, "MİT license, mit licenseé", 4, []),
        (4, "general public", 2, []),
    ]
    rows += [(None, "MIT_License", 2, ["mit"])] * 2 + [
        (5, "x " * 200_000 + "Apache\nlicense", 200_002, ["apache"])
    ]
    result = scan_licenses(with_conflicting_columns(documents(row[:2] for row in rows)))

    assert_same_rows(
        result.select("doc_id", "n_words", "labels"),
        [(row[0], *row[2:]) for row in rows],
    )
    assert scan_licenses(documents([])).collect() == []


def test_word_pattern_has_no_ranges_and_splits_on_all_ascii_separators():
    code_points = [*range(0x180), 0x212A, 0x1F600]
    result = scan_licenses(
        documents((code, f"MIT{chr(code)}License") for code in code_points)
    )
    expected = [
        (code, 2, ["mit"]) if code < 128 and not chr(code).isalnum() else (code, 1, [])
        for code in code_points
    ]

    assert_same_rows(result.select("doc_id", "n_words", "labels"), expected)
    assert "-" not in licenses._WORD_PATTERN


def test_scans_input_once_and_records_positions_only_for_candidates(spark, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)
    staged_dfs = []

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        licenses, "stage", lambda df: staged_dfs.append(stage(df)) or staged_dfs[-1]
    )
    docs = documents(
        [(1, MIT_NOTICE), (2, MIT_NOTICE.replace("charge", "cost")), (3, None)]
    )
    result = scan_licenses(docs.mapInArrow(count_rows, docs.schema))

    assert_same_rows(
        result.select("doc_id", "labels"), [(1, ["mit"]), (2, []), (3, [])]
    )
    assert rows_read.value == 3
    assert [row.doc_id for row in staged_dfs[0].collect() if row.hits] == [1]


def test_idf_includes_non_candidate_rows():
    rows = [
        (1, "alpha beta gamma"),
        (1, "Émile terms"),
        (2, None),
        (3, ""),
        *[(None, "delta")] * 3,
    ]
    templates = [LicenseTemplate("own", "alpha beta gamma delta", ("alpha",))]
    result = scan_licenses(
        documents(rows), templates, families={"Émile terms": "named"}
    )

    rare_idf = 1 + math.log(8 / 2)
    common_idf = 1 + math.log(8 / 4)
    labelled = [
        (1, ["own"], round(3 * rare_idf / (3 * rare_idf + common_idf), 6)),
        (1, ["named"], 0.0),
    ]
    assert_same_rows(
        result.select("doc_id", "labels", "score"),
        labelled + [(row[0], [], 0.0) for row in rows[2:]],
    )


def test_rejects_template_missing_its_key_phrase():
    with pytest.raises(ValueError, match="lacks its key phrase"):
        scan_licenses(
            documents([]), [LicenseTemplate("own", "some terms", ("other terms",))]
        )
