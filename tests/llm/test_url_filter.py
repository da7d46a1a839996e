"""Tests for URL filter rules and alias resolution, using synthetic sites and pages."""

from tabwright.llm.url_filter import extract_declared_links, classify_urls
from tabwright.sources.tables import create_local_table
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import with_conflicting_columns

RULES = [
    ("bad.test", "/", "block"),
    ("bad.test", "/fine", "allow"),
    ("Good.test", "/", "allow"),
    ("good.test", "/", "block"),
    (None, "/", "block"),
]


def create_pages_df(spark, rows):
    rows_with_ids = [(n, *row) for n, row in enumerate(rows)]
    pages = create_local_table(
        spark, rows_with_ids, "page_id long, url string, html string"
    )
    return with_conflicting_columns(pages)


def get_url_verdicts(spark, pages, redirects=(), rules=RULES):
    links = create_local_table(spark, redirects, "source string, target string")
    rules = create_local_table(spark, rules, "host string, path string, action string")
    verdicts = classify_urls(pages, rules, links.union(extract_declared_links(pages)))
    return [row[1:] for row in collect_sorted_rows(verdicts)]


def build_canonical_html(href):
    return f'<head><link rel="canonical" href="{href}"></head>'


def test_applies_longest_matching_rule_for_host_or_parent_domain(spark):
    expected = {
        "http://WWW.Bad.test/x?y#z": ("www.bad.test", "/x", "bad.test/", "block", None),
        "http://bad.test/finer": ("bad.test", "/finer", "bad.test/fine", "allow", None),
        "http://bad.test/Fine": ("bad.test", "/Fine", "bad.test/", "block", None),
        "http://bad.test?/": ("bad.test", "", None, "allow", None),
        "http://notbad.test/": ("notbad.test", "/", None, "allow", None),
        "http://good.test/\n": ("good.test", "/\n", "good.test/", "allow", None),
        "a://É.test/b://bad.test/": ("É.test", "/b://bad.test/", None, "allow", None),
        "bad.test/": ("", "", None, "allow", None),
        None: ("", "", None, "allow", None),
    }
    pages = create_pages_df(spark, [(url, None) for url in expected])
    assert get_url_verdicts(spark, pages.union(pages)) == list(expected.values())


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    rows = [
        ("http://a.test/1", build_canonical_html("https://b.test/2#top")),
        ("http://b.test/2", "<META content='0; URL=/3' http-equiv=Refresh>"),
        ("http://c.test", None),
        ("http://good.test/4", build_canonical_html("//b.test/2")),
        ("http://d.test/5", build_canonical_html("http://good.test/4")),
        ("http://a.test/1?other", build_canonical_html("http://good.test/6")),
        (None, build_canonical_html("http://bad.test/")),
        ("nowhere", "x" * 500_000),
    ]
    redirects = [
        ("http://b.test/3", "http://bad.test/"),
        ("http://bad.test/", "http://c.test/"),
    ]
    verdicts = [
        row[3:]
        for row in get_url_verdicts(
            spark, create_pages_df(spark, rows), [*redirects, (None, None)]
        )
    ]
    blocked = ("block", "http://bad.test/")
    allowed = ("allow", None)
    assert verdicts == [
        blocked,
        blocked,
        blocked,
        allowed,
        blocked,
        allowed,
        allowed,
        allowed,
    ]


def test_relative_links_are_resolved_against_page_url(spark):
    expected_urls = {
        "x?a=1&amp;b=2": "http://a.test/d/e/x?a=1&b=2",
        "../x/./y": "http://a.test/d/x/y",
        "..": "http://a.test/d/",
        "/../x/": "http://a.test/x/",
        "?p=2": "http://a.test/d/e/f?p=2",
        "#top": "http://a.test/d/e/f?q",
        "//b.test/x": "http://b.test/x",
    }
    ignored_html = f"<!-- {build_canonical_html('/no')} --><script>'{build_canonical_html('/no')}'</script><link href=/no>"
    pages = create_pages_df(
        spark,
        [
            ("http://a.test/d/e/f?q", ignored_html + build_canonical_html(href))
            for href in expected_urls
        ],
    )
    assert [
        target for _, target in collect_sorted_rows(extract_declared_links(pages))
    ] == sorted(expected_urls.values())


def test_empty_tables(spark):
    assert get_url_verdicts(spark, create_pages_df(spark, [])) == []
    pages = create_pages_df(spark, [("http://bad.test/", "")])
    assert get_url_verdicts(spark, pages, rules=[]) == [
        ("bad.test", "/", None, "allow", None)
    ]
