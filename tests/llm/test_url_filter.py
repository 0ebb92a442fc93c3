"""All sites in this file are synthetic test data."""

from __future__ import annotations

import re

from plaudit.llm import queries
from plaudit.llm.url_filter import filter_urls, create_rule_table
from tests.llm.corpora import create_partitioned_df

PAGES_SCHEMA = "page_id long, url string, html string"
RULES_SCHEMA = "verdict string, host string, path string"


def brute_force_verdict(url):
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (domain + prefix, verdict)
        for verdict, domain, prefix in queries.URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def make_canonical_link_html(href):
    return f'<html><head><LINK href="{href}"\n REL=canonical></head></html>'


def test_rules_match_brute_force_on_edge_case_urls(spark):
    urls = [
        *(
            None,
            "",
            "example.com/en/",
            "://",
            "http://example.com",
            "http://example.com?x=/en/",
            "x://net/es/",
        ),
        *(
            "HTTP://WWW.Example.COM/en/a#b",
            "http://a.www.example.com/en/",
            "http://awww.example.com/en/?q",
        ),
        *(
            "http://example.com/EN/",
            "http://example.com/en",
            "http://badexample.com/en/",
            "http://a.net:80/es/",
        ),
        *(
            "http://É.net/fr/\n",
            "http://a.org/?to=http://b.net/es/",
            "http://" + "a." * 50_000 + "net/fr/",
        ),
    ]
    rows = [(i, url, None) for i, url in enumerate(urls)]
    rows = [(None, "http://a.net/es/", ""), *rows, rows[-1]]
    result_df = filter_urls(
        create_partitioned_df(spark, rows, PAGES_SCHEMA),
        create_rule_table(spark, queries.URL_RULES),
    ).orderBy("page_id")
    assert [row[:5] for row in result_df.collect()] == [
        (page_id, *brute_force_verdict(url)) for page_id, url, _ in rows
    ]


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark, no_broadcasts):
    blocked_url = "http://bad.test/page?a=1&b=2"
    pages = {
        "http://mirror.test/1": (
            make_canonical_link_html("HTTPS://Bad.test/page?a=1&amp;b=2#top"),
            "block",
        ),
        "http://mirror.test/a/b/2": (make_canonical_link_html("./../../1"), "block"),
        "https://mirror.test/3": (
            "<meta http-equiv='Refresh' content='0; URL=/a/b/2'>",
            "block",
        ),
        "http://good.test/copy": (make_canonical_link_html("//mirror.test/3"), "allow"),
        "http://beyond.test/": (
            make_canonical_link_html("http://good.test/copy"),
            "block",
        ),
        "http://short.test": (None, "block"),
        "http://loop.test/a": (make_canonical_link_html("b"), "allow"),
        "http://loop.test/b": (make_canonical_link_html("a"), "allow"),
        "http://quoted.test/": (
            f"<!-- {make_canonical_link_html(blocked_url)} --><script>'{make_canonical_link_html(blocked_url)}'</script><a href={blocked_url}>",
            "allow",
        ),
        "http://styled.test/": (
            f'<link rel="stylesheet" href="{blocked_url}">'
            + make_canonical_link_html("mailto:x@bad.test"),
            "allow",
        ),
        "no url": (make_canonical_link_html(blocked_url), "allow"),
    }
    redirects = [
        ("http://short.test/", "http://uncrawled.test/"),
        ("http://uncrawled.test/", blocked_url),
        (None, blocked_url),
    ]
    rules = [
        ("block", "Bad.test", "/"),
        ("allow", "good.test", "/"),
        ("block", "good.test", "/"),
        ("block", None, "/"),
    ]
    actual = filter_urls(
        create_partitioned_df(
            spark,
            [
                (page_id, url, html)
                for page_id, (url, (html, _)) in enumerate(pages.items())
            ],
            PAGES_SCHEMA,
        ),
        create_partitioned_df(spark, rules, RULES_SCHEMA),
        create_partitioned_df(spark, redirects, "from_url string, to_url string"),
    )
    actual = sorted(actual.collect())
    assert [row.verdict for row in actual] == [verdict for _, verdict in pages.values()]
    assert {row.blocked_alias for row in actual[:6]} == {"bad.test/page?a=1&b=2"}


def test_handles_empty_tables(spark):
    assert (
        filter_urls(
            create_partitioned_df(spark, [], PAGES_SCHEMA),
            create_rule_table(spark, queries.URL_RULES),
        ).collect()
        == []
    )
    pages_df = create_partitioned_df(spark, [(1, "http://a.test/", None)], PAGES_SCHEMA)
    assert (
        filter_urls(pages_df, create_rule_table(spark, [])).first().verdict == "allow"
    )


def test_query_matches_brute_force(spark, medium_dir):
    pages = (
        queries.read_table(spark, medium_dir, "pages")
        .select("page_id", "url")
        .collect()
    )
    actual = sorted(
        row[:5] for row in queries.url_verdicts(spark, medium_dir).collect()
    )
    assert actual == sorted(
        (page_id, *brute_force_verdict(url)) for page_id, url in pages
    )
