import hashlib
from itertools import count

from offercast.llm import queries
from offercast.llm.url_filter import ALLOW, BLOCK, classify_urls, create_rule_table
from tests.comparing import assert_same_rows, assert_same_table
from tests.llm.corpora import run_reference_sql, with_conflicting_columns
from tests.samples import table

PAGE_SCHEMA = "page_id bigint, url string"


def test_url_verdicts_match_reference_sql_on_shared_data(spark, data_dir):
    assert_same_table(
        queries.url_verdicts(spark, data_dir),
        run_reference_sql("url_verdicts", data_dir),
    )


def test_handles_rule_precedence_edge_case_rows_and_conflicting_columns(
    spark, without_broadcasts
):
    long_host = "a." * 5_000 + "net"
    long_path = "/es/" + "x/" * 50_000
    cases = [
        (
            "HTTP://WWW.Example.com/en/a?b#c",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            ALLOW,
        ),
        ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", BLOCK),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", ALLOW),
        ("http://example.com?next=ftp://a.net/es/", "example.com", "", None, ALLOW),
        ("http://É.net/es", "É.net", "/es", None, ALLOW),
        (f"http://{long_host}{long_path}", long_host, long_path, "net/es/", BLOCK),
        ("file:///en/", "", "/en/", None, ALLOW),
        *((url, "", "", None, ALLOW) for url in (None, None, "", "example.com/en/")),
    ]
    pages = with_conflicting_columns(
        table(
            PAGE_SCHEMA, [(page_id, case[0]) for case in cases for page_id in (1, None)]
        )
    )
    expected = [(page_id, *case[1:]) for case in cases for page_id in (1, None)]
    assert_same_rows(
        classify_urls(pages, create_rule_table(spark, queries.URL_RULES)), expected
    )


def test_ties_prefer_longer_host_then_block_verdict(spark):
    rules = [
        ("a.org/", ALLOW),
        ("org/bc", BLOCK),
        ("B.org/", ALLOW),
        ("b.org/", BLOCK),
        (None, BLOCK),
        ("org", None),
    ]
    pages = table(
        PAGE_SCHEMA,
        [
            (1, "http://a.org/bcd"),
            (2, "http://b.org/"),
            (3, "http://c.org/bcd"),
            (4, "http://c.org"),
        ],
    )
    result_df = classify_urls(
        pages, table("rule string, verdict string", rules)
    ).select("page_id", "rule", "verdict")
    assert_same_rows(
        result_df,
        [
            (1, "a.org/", ALLOW),
            (2, "b.org/", BLOCK),
            (3, "org/bc", BLOCK),
            (4, None, ALLOW),
        ],
    )


def test_hash_prefix_collision_does_not_match_rule(spark):
    rules_by_prefix = {}
    for rule in (f"h{i}.org/" for i in count()):
        if (
            colliding_rule := rules_by_prefix.setdefault(
                hashlib.sha256(rule.encode()).digest()[:4], rule
            )
        ) != rule:
            break
    pages = table(PAGE_SCHEMA, [(1, f"http://{rule}"), (2, f"http://{colliding_rule}")])
    result_df = classify_urls(pages, create_rule_table(spark, {rule: BLOCK}))
    assert_same_rows(result_df.select("page_id", "verdict"), [(1, BLOCK), (2, ALLOW)])


def test_handles_empty_page_or_rule_table(spark):
    assert (
        classify_urls(
            table(PAGE_SCHEMA, []), create_rule_table(spark, queries.URL_RULES)
        ).collect()
        == []
    )
    result_df = classify_urls(
        table(PAGE_SCHEMA, [(1, "http://a.org/")]),
        create_rule_table(spark, {}),
        default=BLOCK,
    )
    assert_same_rows(result_df, [(1, "a.org", "/", None, BLOCK)])
