"""Tests for URL filtering. All URLs are synthetic and no network requests are made."""

import pytest

from kerbline.llm.queries import URL_RULES
from kerbline.llm.url_filter import apply_url_rules
from kerbline.schema import schema_from_names
from tests.helpers import values
from tests.llm.corpora import PAGES_SCHEMA, sort_rows, table

RULES_SCHEMA = schema_from_names(("action", "host", "path"))
BLOCKED_URL = "http://bad.net/es/1"


def make_canonical_link_html(target):
    return f'<html><head><link href="{target}" rel=canonical></head>'


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://Example.COM/en/a?b#c": (
            "example.com",
            "/en/a",
            "example.com/en/",
            "block",
        ),
        "x://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://net/fr/": ("net", "/fr/", "net/fr/", "block"),
        "http://É.net/fr?u=http://a.net/es/": ("É.net", "/fr", None, "allow"),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        "http://tie.org/": ("tie.org", "/", "tie.org", "allow"),
        "http://a.net/es/"
        + "x/" * 50_000: ("a.net", "/es/" + "x/" * 50_000, "net/es/", "block"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    edge_case_rules = [
        ("block", "TIE.org", None),
        ("allow", "tie.org", ""),
        ("block", None, "/"),
        (None,) * 3,
    ]
    pages = [*enumerate(cases), (5, "http://net/fr/"), (None, "http://net/fr/")]
    result_df = apply_url_rules(
        table(spark, pages, PAGES_SCHEMA),
        table(spark, [*URL_RULES * 2, *edge_case_rules], RULES_SCHEMA),
    )
    assert values(result_df.drop("blocked_by")) == sort_rows(
        (n, *cases[url]) for n, url in pages
    )


@pytest.mark.usefixtures("as_if_huge")
def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    meta_refresh_html = (
        """<META content="0; URL='../one/./a?x=1&amp;y=2'" HTTP-EQUIV="Refresh">"""
    )
    blocked_aliases = [
        (
            "http://a.org/one/a?x=1&y=2",
            make_canonical_link_html("HTTPS://BAD.net/es/1#top"),
        ),
        ("https://a.org/two/b", meta_refresh_html),
        ("http://a.org/two/c", make_canonical_link_html("b")),
        ("http://a.org/d", make_canonical_link_html("/two/c")),
        ("http://b.org/", make_canonical_link_html("//a.org/d")),
        ("http://a.org/one/a?old", make_canonical_link_html("?x=1&y=2")),
        ("http://hop.org/0", None),
        *(
            (f"http://mirror.org/{n}", make_canonical_link_html(BLOCKED_URL))
            for n in range(30)
        ),
    ]
    allowed = [
        (
            "http://c.org/1",
            f"<!-- {make_canonical_link_html(BLOCKED_URL)} --><script>'{make_canonical_link_html(BLOCKED_URL)}'</script>",
        ),
        (
            "http://c.org/2",
            f'<a href="{BLOCKED_URL}">' * 20_000 + make_canonical_link_html("#top"),
        ),
        ("http://c.org/3", make_canonical_link_html("http://good.com/")),
        ("http://good.com/", make_canonical_link_html("http://bad.net/fr/2")),
        (None, make_canonical_link_html(BLOCKED_URL)),
    ]
    directly_blocked = [("http://bad.net/fr/2", "")]
    hops = [(f"http://hop.org/{n}", f"http://hop.org/{n + 1}") for n in range(3)]
    redirects = [
        *hops,
        ("http://hop.org/3", BLOCKED_URL),
        (BLOCKED_URL, "http://hop.org/1"),
        (BLOCKED_URL, None),
    ]
    pages = [
        (n, *page)
        for n, page in enumerate([*blocked_aliases, *allowed, *directly_blocked])
    ]
    result_df = apply_url_rules(
        table(spark, pages, PAGES_SCHEMA),
        table(spark, URL_RULES, RULES_SCHEMA),
        table(spark, redirects, schema_from_names(("url", "target"))),
    )
    assert [
        row[1:] for row in values(result_df, "page_id", "verdict", "blocked_by")
    ] == [
        *[("block", "bad.net/es/1")] * len(blocked_aliases),
        *[("allow", None)] * len(allowed),
        ("block", None),
    ]


def test_handles_empty_pages_or_rules(spark):
    assert apply_url_rules(
        table(spark, [], PAGES_SCHEMA), table(spark, URL_RULES, RULES_SCHEMA)
    ).isEmpty()
    result_df = apply_url_rules(
        table(spark, [(1, BLOCKED_URL)], PAGES_SCHEMA), table(spark, [], RULES_SCHEMA)
    )
    assert values(result_df, "rule", "verdict") == [(None, "allow")]
