"""URL rules and the blocklist. All URLs here are made up for the tests."""

import pytest

from lodgelens.llm.bloom import BlockedBloomFilter
from lodgelens.llm.urls import UrlRule, classify_urls
from tests.comparing import assert_rows_equal
from tests.llm.corpus import with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string"
RULES = [
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
]


def pages(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), PAGES_SCHEMA)


def test_applies_longest_matching_rule_with_blocklist_fallback(spark):
    cases = [
        (
            "http://a.Example.COM/en/1?x#y",
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "http://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("http://example.com/listed", "example.com", "/listed", "com/", "allow"),
        ("http://example.com?to=http://b/en/", "example.com", "", None, "allow"),
        (
            "https://u@WWW.example.org.:443/p/?b=2&utm_source=x&a=1#top",
            "u@www.example.org.:443",
            "/p/",
            None,
            "block",
        ),
        ("http://example.org/P?a=1&b=2", "example.org", "/P", None, "allow"),
        ("http://É.org/" + "x" * 10**6, "É.org", "/" + "x" * 10**6, None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    blocklist = [
        "http://example.org/p?a=1&b=2",
        "http://example.com/listed",
        "example.com/en/",
        None,
    ]
    pages_df = spark.createDataFrame(
        [(None, case[0]) for case in cases] * 2, PAGES_SCHEMA
    )
    classified_df = classify_urls(
        with_conflicting_columns(pages_df, "host", "listed"),
        pages(spark, blocklist * 2),
        RULES,
    )
    assert_rows_equal(
        classified_df.select("host", "path", "rule", "verdict"),
        [case[1:] for case in cases] * 2,
    )


@pytest.mark.usefixtures("as_if_large")
def test_exact_join_removes_bloom_filter_false_positives(spark):
    urls = [f"http://example.org/{n}" for n in range(2000)] + [
        "http://example.org/0"
    ] * 1000
    rows = classify_urls(
        pages(spark, urls), pages(spark, urls[:500]), bits_per_url=4
    ).collect()
    assert sorted(r.page_id for r in rows if r.verdict == "allow") == list(
        range(500, 2000)
    )
    assert len(rows) == 3000 and any(
        row.possible_hit and not row.listed for row in rows
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    probed_df = BlockedBloomFilter(spark.range(20_000), "id").probe(
        spark.range(220_000), "id", "hit"
    )
    assert probed_df.filter("id < 20000 AND hit").count() == 20_000
    assert probed_df.filter("id >= 20000 AND hit").count() < 400


def test_empty_tables(spark):
    pages_df = pages(spark, ["http://example.org/"])
    empty_df = pages(spark, [])
    assert classify_urls(pages_df, empty_df).first().verdict == "allow"
    assert classify_urls(empty_df, pages_df, RULES).collect() == []
