"""Test URL rule matching and block propagation to aliases. All hosts and pages are synthetic."""

from urllib.parse import urljoin

import pytest
from pyspark.sql.functions import col, lit

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import with_conflicting_columns
from tickwright.llm import urls
from tickwright.llm.queries import url_rules
from tickwright.llm.url_filter import classify_pages

PAGE = "page_id long, url string, html string"
RULE = "verdict string, host string, path string"
BLOCKED = "http://bad.example.com/en/1"
ALLOWED = "http://www.example.com/en/1"


def pages(spark, *rows):
    return spark.createDataFrame(
        [(page_id, *row) for page_id, row in enumerate(rows)], PAGE
    )


def canonical_link_html(target: str) -> str:
    return f'<html><head><link rel="canonical" href="{target}"></head></html>'


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "HTTP://A.Example.COM/en/x?q#f",
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        (
            "x://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("://net/es/", "net", "/es/", "net/es/", "block"),
        ("x://É.org/?u=http://a.net/fr/", "É.org", "/", None, "allow"),
        (
            "http://" + "a." * 50_000 + "net/fr/",
            "a." * 50_000 + "net",
            "/fr/",
            "net/fr/",
            "block",
        ),
        ("a.net/fr/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = with_conflicting_columns(
        pages(spark, *((url, None) for url, *_ in cases * 2))
    )
    classified = classify_pages(
        pages_df.withColumn("page_id", lit(None)), url_rules(spark)
    )
    assert_same_rows(
        classified.select("url", "host", "path", "rule", "verdict"), cases * 2
    )


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark, tiny_sizes):
    pages_df = pages(
        spark,
        (
            "https://a.org/x/1?utm_source=feed#top",
            canonical_link_html("../hop?a=1&amp;b=2"),
        ),
        (
            "http://a.org/hop?a=1&b=2",
            "<META content='0; URL=//short.org/0' HTTP-EQUIV=refresh>",
        ),
        ("http://a.org:80/x/1", None),
        (ALLOWED, canonical_link_html(BLOCKED)),
        (
            "http://b.org/",
            f"<!-- {canonical_link_html(BLOCKED)} --><script>{canonical_link_html(BLOCKED)}</script>",
        ),
        (
            "http://c.org/",
            f'<link rel="stylesheet" href="{BLOCKED}">'
            + canonical_link_html("http://b.org"),
        ),
        ("http://d.net/fr/", canonical_link_html("http://e.com/")),
        (None, canonical_link_html(BLOCKED)),
    )
    hops = [f"http://short.org/{n}" for n in range(5)]
    redirect_rows = [*zip(hops, [*hops[1:], BLOCKED]), (hops[2], hops[0])]
    redirect_rows += [(None, BLOCKED), (hops[1], None)]
    redirects = spark.createDataFrame(redirect_rows, "url string, target string")
    classified = classify_pages(pages_df, url_rules(spark), redirects).orderBy(
        "page_id"
    )
    expected = (
        [("block", BLOCKED)] * 3
        + [("allow", None)] * 3
        + [("block", None), ("allow", None)]
    )
    assert collect_rows(classified.select("verdict", "blocked_alias")) == expected


def test_allow_rule_takes_precedence_on_tie(spark):
    rules = spark.createDataFrame(
        [("block", "A.org", None), ("allow", "a.org", "")], RULE
    )
    classified = classify_pages(pages(spark, ("http://a.org", "")), rules)
    assert collect_rows(classified.select("rule", "verdict")) == [("a.org", "allow")]


def test_handles_empty_inputs_and_rejects_null_verdict(spark):
    assert collect_rows(classify_pages(pages(spark), url_rules(spark))) == []
    classified = classify_pages(pages(spark, (BLOCKED, "")), url_rules(spark).limit(0))
    assert collect_rows(classified.select("verdict")) == [("allow",)]
    with pytest.raises(ValueError, match="verdict"):
        classify_pages(
            pages(spark), spark.createDataFrame([(None, "a.org", "/")], RULE)
        )


def test_resolve_url_matches_urljoin(spark):
    links = "g ./g g/ /g //h/g ?y g?y#s . .. ../g ../../../g /a/../g g/./h https://h/g".split()
    pairs = [
        (base, link) for base in ("http://a/b/c/d?q", "http://a") for link in links
    ]
    links_df = spark.createDataFrame(pairs, "base string, link string")
    resolved = links_df.select(urls.resolve_url(col("link"), col("base")))
    assert collect_rows(resolved) == [(urljoin(*pair),) for pair in pairs]
