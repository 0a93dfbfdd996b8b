"""Tests for URL filtering and link resolution. All URLs are synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderloom.llm.jobs import URL_RULES, url_verdicts
from orderloom.llm.urls import (
    filter_urls,
    extract_link_targets,
    normalize_url,
    resolve_url,
)
from tests.llm.corpora import collect_multiset, write_tables

URL_FILTER_CASES = {
    "http://a.net/x": ("a.net", "/x", "net/", "block"),
    "https://WWW.Example.NET/en/1?q=/de/#f": (
        "www.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "https://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
    "https://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
    "https://a.b.example.com/de/": (
        "a.b.example.com",
        "/de/",
        "example.com/de/",
        "block",
    ),
    "https://b.example.com/de": ("b.example.com", "/de", None, "allow"),
    "ftp://É.org/fr/x://y.net/": ("É.org", "/fr/x://y.net/", "org/fr/", "allow"),
    "http://net/": ("net", "/", "net/", "block"),
    "http://planet/": ("planet", "/", None, "allow"),
    "http://b.net:8080/": ("b.net:8080", "/", None, "allow"),
    "http://c.net?x/y": ("c.net", "", None, "allow"),
    "a.net/x": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def make_canonical_html(target):
    return f'<html><head><link href="{target}" rel="canonical"></head>'


def run_url_filter(spark, pages, rules=URL_RULES, redirects=()):
    pages_df = spark.createDataFrame(pages, "page_id long, url string, html string")
    pages_df = pages_df.withColumns(
        dict.fromkeys(["host", "rule", "verdict", "root", "targets"], F.lit("extra"))
    )
    rules = spark.createDataFrame(
        list(rules), "host string, path string, verdict string"
    )
    return filter_urls(
        pages_df,
        rules,
        spark.createDataFrame(list(redirects), "url string, target string"),
    )


def test_longest_matching_rule_takes_precedence(spark, tmp_path):
    pages = pa.table(
        {
            "page_id": range(len(URL_FILTER_CASES)),
            "url": list(URL_FILTER_CASES),
            "html": ["<p>"] * len(URL_FILTER_CASES),
        }
    )
    verdicts_df = url_verdicts(spark, write_tables(tmp_path, pages=pages))
    assert [tuple(row)[1:5] for row in sorted(verdicts_df.collect())] == list(
        URL_FILTER_CASES.values()
    )


def test_blocks_propagate_to_aliases_unless_one_is_explicitly_allowed(any_session):
    chained_pages = [
        (
            n,
            f"http://hop{n}.com/",
            make_canonical_html(f"//www.hop{n + 1}.com?utm_source=x"),
        )
        for n in range(10, 18)
    ]
    mirror_pages = [
        (n, f"http://mirror.com/{n}", make_canonical_html("http://hop10.com/"))
        for n in range(100, 200)
    ]
    pages = [
        (
            1,
            "http://short.com/1",
            "x" * 2_000_000
            + "<META HTTP-EQUIV=refresh content='0; URL=http://spam.net/a'>",
        ),
        (2, "http://ok.org/fr/a", make_canonical_html("http://bad.net/b")),
        (3, "http://bad.net/b", None),
        (4, "http://copy.com/b", make_canonical_html("http://bad.net/b")),
        (
            5,
            "http://clean.com/",
            f"<!-- {make_canonical_html('http://spam.net/a')} --><a href='http://spam.net/a'>",
        ),
        (5, "http://clean.com/", ""),
        (None, None, make_canonical_html("http://spam.net/a")),
    ]
    verdicts_df = run_url_filter(
        any_session,
        pages + chained_pages + mirror_pages,
        redirects=[("http://hop18.com", "http://example.com/de/")],
    )
    assert collect_multiset(verdicts_df, "page_id", "verdict", "blocked_by") == {
        (1, "block", "net/"): 1,
        (2, "allow", None): 1,
        (3, "block", None): 1,
        (4, "allow", None): 1,
        (5, "allow", None): 2,
        (None, "allow", None): 1,
        **{
            (page[0], "block", "example.com/de/"): 1
            for page in chained_pages + mirror_pages
        },
    }


def test_allow_rule_wins_ties_and_incomplete_rules_are_ignored(spark):
    rules = [
        ("A.com", "/", "block"),
        ("a.com", "/", "allow"),
        ("a.com", "/", "allow"),
        ("a.com", "/x", None),
    ]
    assert collect_multiset(
        run_url_filter(spark, [(1, "http://a.com/x", "")], rules), "rule", "verdict"
    ) == {("a.com/", "allow"): 1}
    with pytest.raises(Exception, match="allow or block"):
        run_url_filter(spark, [], [("a.com", "/", "deny")])


def test_handles_empty_pages_and_rules(spark):
    assert run_url_filter(spark, []).isEmpty()
    assert (
        run_url_filter(spark, [(1, "http://a.net/", "")], rules=[]).first().verdict
        == "allow"
    )


def test_links_are_resolved_against_page_url(spark):
    expected = {
        "c": "h.com/a/c",
        "../c/./d?b=2&amp;a=1": "h.com/c/d?a=1&b=2",
        "/": "h.com",
        "?page=2#top": "h.com/a/b?page=2",
        "HTTP://M.Other.com:80/index.html": "other.com",
        "mailto:someone": None,
    }
    pages_df = spark.createDataFrame(
        [(target, make_canonical_html(target)) for target in expected],
        "target string, html string",
    )
    normalized_url = normalize_url(
        resolve_url(
            F.lit("https://www.h.com/a/b?x=1"), extract_link_targets(F.col("html"))[0]
        )
    )
    assert dict(pages_df.select("target", normalized_url).collect()) == expected
