"""Tests for URL rule matching, alias extraction and block propagation."""

import pytest

from tests.llm import brute_force
from tests.llm.corpora import assert_colliding_columns_preserved, with_colliding_columns
from tests.support import assert_same_rows, create_df, collect_rows
from txnlens.llm import queries, urls


def evaluate_urls(spark, page_urls, rules, aliases=(), **options):
    pages_df = with_colliding_columns(
        create_df(spark, "url string", [(url,) for url in page_urls])
    )
    aliases_df = create_df(spark, "url string, target string", aliases)
    rows = urls.classify_urls(
        pages_df, urls.create_rules_df(spark, rules), aliases_df, **options
    ).collect()
    assert_colliding_columns_preserved(rows)
    return rows


def test_longest_matching_rule_takes_precedence(spark, sample, no_broadcasts):
    page_urls = [
        None,
        None,
        "",
        "example.com/en/",
        "://",
        "http://com",
        "http://com/",
        "http://telecom/",
        "HTTP://WWW.Example.COM/en/A?b#c",
        "http://a.www.example.com/en/",
        "http://example.com/EN/",
        "http://myexample.com/en/",
        "http://example.com/en",
        "http://example.com:80/en/",
        "http://É.net/fr/\n",
        "http://a.net?/es/",
        "http://a.net#/es/",
        "a://b.net/es/://c.com/",
        "http://.net/es/",
        "http://" + "a." * 50_000 + "net/es/" + "b/" * 50_000,
        *(url for url, in brute_force.table(sample, "pages", "url")),
    ]
    expected = [brute_force.match_url_rule(url, queries.URL_RULES) for url in page_urls]
    assert_same_rows(
        [
            (r.host, r.path, r.rule, r.verdict)
            for r in evaluate_urls(spark, page_urls, queries.URL_RULES)
        ],
        [(*parts, action or "allow") for *parts, action in expected],
    )


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark):
    rules = [
        ("block", "bad.test/"),
        ("allow", "good.test/"),
        (None, "test/"),
        ("block", None),
    ]
    hops = [f"http://hop{n}.test/" for n in range(20)]
    aliases = [
        *zip(hops, [*hops[1:], "https://BAD.test/page#top"]),
        ("http://good.test/", hops[3]),
        ("http://beyond.test/", "http://good.test/"),
        ("http://fine.test/?id=1", "http://good.test/other"),
        ("http://fine.test/?id=2", hops[9]),
        (None, hops[0]),
        ("junk", hops[0]),
    ]
    blocked = [
        hops[0],
        "https://hop7.test/#x",
        "http://beyond.test/",
        "http://fine.test/?id=2",
    ]
    allowed = [
        "http://good.test/",
        "http://fine.test/?id=1",
        "http://hop0.test/x",
        None,
        "junk",
    ]
    rows = evaluate_urls(spark, blocked + allowed, rules, aliases * 2)
    assert {row.url: (row.verdict, row.blocked_alias) for row in rows} == {
        **dict.fromkeys(blocked, ("block", "bad.test/page")),
        **dict.fromkeys(allowed, ("allow", None)),
    }


def test_handles_rule_ties_default_action_and_empty_input(spark):
    tied_rules = [("block", "a.test/"), ("allow", "a.test/")]
    rows = evaluate_urls(
        spark, ["http://a.test/", "http://b.test/"], tied_rules, default="block"
    )
    assert {row.host: row.verdict for row in rows} == {
        "a.test": "allow",
        "b.test": "block",
    }
    assert evaluate_urls(spark, [], []) == []
    with pytest.raises(ValueError, match="deny"):
        evaluate_urls(spark, [], [("deny", "a.test/")])


def test_resolves_canonical_links_and_meta_refreshes(spark):
    targets_by_html = {
        '<link rel="canonical" href="http://b.test/x?a=1&amp;b=2">': "http://b.test/x?a=1&b=2",
        "<LINK HREF=//c.test/y\nREL=Canonical>": "https://c.test/y",
        "<link href='/top' rel='canonical'/>": "https://a.test/top",
        '<link rel="canonical" href="?p=2">': "https://a.test/one/two/page?p=2",
        '<meta http-equiv="Refresh" content="0; URL=\'next\'">': "https://a.test/one/two/next",
        '<meta content="5;url=../up" http-equiv=refresh>': "https://a.test/one/up",
        "x" * 10**6
        + '<link rel=canonical href="../../../../far">': "https://a.test/far",
    }
    no_alias_html = [
        None,
        "",
        '<link rel="stylesheet" href="canonical.css"><meta http-equiv="refresh" content="30">',
        '<!-- <link rel=canonical href=/no> --><script>"<link rel=canonical href=/no>"</script>',
        "<link " * 50_000,
    ]
    rows = [
        ("https://a.test/one/two/page?q#f", html)
        for html in [*targets_by_html, *no_alias_html]
    ]
    aliases_df = urls.extract_url_aliases(
        create_df(spark, "url string, html string", rows)
    )
    assert sorted(target for _, target in collect_rows(aliases_df)) == sorted(
        targets_by_html.values()
    )


def test_query_combines_declared_aliases_and_redirects(spark):
    canonical_link = '<link rel="canonical" href="http://b.org/">'
    rows = [(1, "http://a.org/", canonical_link), (2, None, None)]
    pages_df = create_df(spark, queries.SCHEMAS["pages"], rows)
    redirects_df = create_df(
        spark, "url string, target string", [("http://b.org/", "http://c.net/es/1")]
    )
    assert sorted(collect_rows(queries.url_verdicts(pages_df, redirects_df))) == [
        (1, "a.org", "/", None, "block", "c.net/es/1"),
        (2, "", "", None, "allow", None),
    ]
