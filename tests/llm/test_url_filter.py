from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tellerlake.llm.bloom import BlockedBloomFilter
from tellerlake.llm.url_filter import canonical_url, evaluate_urls
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows, evaluate_expression, make_df

RULE_SCHEMA = "host string, path string, verdict string"
PAGE_SCHEMA = "page_id long, url string"
EXPECTED_VERDICTS = {
    "http://a.net/x": ("a.net", "/x", "net/", "block"),
    "https://WWW.Example.NET/en/1?q=/de/#f": (
        "www.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "https://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
    "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "https://example.net?x=/en/": ("example.net", "", None, "allow"),
    "https://planet/": ("planet", "/", None, "allow"),
    "http://shop.org": ("shop.org", "", "shop.org", "block"),
    "https://www.BAD.com:443//page/?utm_source=x#top": (
        "www.bad.com:443",
        "//page/",
        None,
        "block",
    ),
    "https://bad.com/page?id=1": ("bad.com", "/page", None, "allow"),
    "x://É.org/a://b.net/": ("É.org", "/a://b.net/", None, "allow"),
    "http://" + "a." * 50_000 + "net/": ("a." * 50_000 + "net", "/", "net/", "block"),
    "example.net/de/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


@pytest.mark.parametrize("max_filter_bytes", [32, 2**20], ids=["saturated", "roomy"])
def test_applies_longest_rule_then_blocklist_regardless_of_bloom_filter_size(
    spark, max_filter_bytes
):
    rules = [
        ("net", "/", "block"),
        ("Example.net", "/en/", "allow"),
        ("shop.org", None, "allow"),
        ("shop.org", "", "block"),
        (None, "/", "block"),
    ]
    blocklist = [
        "http://bad.com/page",
        "http://example.net/en/1?q=/de/",
        None,
        "",
        *(f"x://{n}/" for n in range(2000)),
    ]
    pages = [
        *enumerate(EXPECTED_VERDICTS),
        (0, "http://a.net/x"),
        (None, "http://a.net/x"),
    ]
    evaluated = evaluate_urls(
        with_conflicting_columns(make_df(spark, PAGE_SCHEMA, pages)),
        make_df(spark, RULE_SCHEMA, rules),
        make_df(spark, "url string", zip(blocklist)),
        max_filter_bytes,
    )
    assert_same_rows(
        evaluated.drop("canonical_url", "listed"),
        [(page_id, *EXPECTED_VERDICTS[url]) for page_id, url in pages],
    )


def test_empty_tables_block_nothing(spark):
    rules = make_df(spark, RULE_SCHEMA, [])
    empty_df = make_df(spark, PAGE_SCHEMA, [])
    assert (
        evaluate_urls(
            make_df(spark, PAGE_SCHEMA, [(1, "http://a.net/")]), rules, empty_df
        )
        .first()
        .verdict
        == "allow"
    )
    assert evaluate_urls(empty_df, rules, empty_df).isEmpty()


def test_rejects_malformed_rule(spark):
    empty_df = make_df(spark, PAGE_SCHEMA, [])
    with pytest.raises(PySparkException, match="malformed URL rule"):
        evaluate_urls(
            empty_df, make_df(spark, RULE_SCHEMA, [("net", "en/", "block")]), empty_df
        )


def test_equivalent_urls_have_same_canonical_form(spark):
    urls = [
        "HTTP://me@www.Site.org.:80/a//b/?z=1&utm_medium=m&a=2#f",
        "https://site.org/a/b?a=2&z=1",
        "site.org",
    ]
    assert evaluate_expression(spark, canonical_url(F.col("value")), urls) == [
        "site.org/a/b?a=2&z=1"
    ] * 2 + [None]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BlockedBloomFilter.build(spark.range(20_000))
    matches = spark.range(120_000).filter(bloom.might_contain("id"))
    true_positives, false_positives = matches.selectExpr(
        "count_if(id < 20000)", "count_if(id >= 20000)"
    ).first()
    assert true_positives == 20_000 and false_positives < 300
