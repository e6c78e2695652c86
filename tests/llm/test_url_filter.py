"""Tests for URL filtering, using synthetic hosts and rules."""

import re
from itertools import product

import pytest

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    fetch_sql_rows,
    table,
    with_conflicting_columns,
)
from tests.support import physical_plan, rows, same
from viewtally.catalogue import load_sql_spec
from viewtally.llm import queries
from viewtally.llm.url_filter import classify_urls

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"
RESULT_COLUMNS = "page_id", "host", "path", "rule", "verdict"

VALID_RULES = [
    *queries.URL_RULES,
    ("a.test", "/", "block"),
    ("test", "/xy", "allow"),
    ("b.test", "/both", "allow"),
    ("b.test", "/both", "block"),
    ("c.b.test", "", "block"),
    ("é.test", "/ü", "block"),
    *((f"site{number}.test", "/", "block") for number in range(300)),
]
HOSTS = [
    "org",
    "example.org",
    "WWW.Example.ORG",
    "badexample.org",
    "example.org:80",
    "org.",
    "example.com",
    "",
]
HOSTS += [
    "a.test",
    "x..a.test",
    "b.test",
    "z.c.b.test",
    "é.test",
    "É.test",
    "site7.test",
    "a." * 2_000 + "test",
]
PATHS = [
    "",
    "/",
    "/es",
    "/es/",
    "/ES/",
    "/en/12?x=/fr/",
    "/fr/#top",
    "/de/a\nb",
    "?/de/",
    "/xyz",
    "/both",
    "/üb",
]
URLS = [f"https://{host}{path}" for host, path in product(HOSTS, PATHS)]
URLS += [
    None,
    "",
    "example.org/es/",
    "://example.org/es/",
    "a://b://example.org/es/",
    "x://com/de/" + "p" * 100_000,
]


def expected_verdict(url, rules, default="allow"):
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
    ]
    best_rule = max(
        matching_rules,
        key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2] == "block"),
        default=None,
    )
    return (
        (host, path, best_rule[0] + best_rule[1], best_rule[2])
        if best_rule
        else (host, path, None, default)
    )


@pytest.mark.parametrize("prefix_bytes", [1, 4])
def test_verdicts_match_brute_force_despite_prefix_collisions(spark, prefix_bytes):
    pages = list(enumerate(URLS))
    result = classify_urls(
        table(spark, pages, PAGES),
        table(spark, VALID_RULES, RULES),
        prefix_bytes=prefix_bytes,
    )
    assert same(
        rows(result, *RESULT_COLUMNS),
        [(page_id, *expected_verdict(url, VALID_RULES)) for page_id, url in pages],
    )


def test_handles_edge_cases_and_conflicting_columns_with_skewed_host(
    spark, no_broadcasts, small_keys_are_hot
):
    invalid_rules = [
        (None, "/", "allow"),
        ("", "", "allow"),
        ("com", "/", None),
        ("com", "/", "maybe"),
    ]
    rules = [
        *invalid_rules,
        ("or", "g/", "allow"),
        ("A.TEST", None, "allow"),
        ("A.TEST", None, "allow"),
    ]
    pages = [*enumerate(URLS), *[(None, "http://a.test/hot")] * 200]
    source_df = with_conflicting_columns(table(spark, pages, PAGES), "host", "RULE")
    result = classify_urls(source_df, table(spark, rules, RULES), "block")
    assert_conflicting_columns_preserved(result)
    expected = [
        (page_id, *expected_verdict(url, [("a.test", "", "allow")], "block"))
        for page_id, url in pages
    ]
    assert same(rows(result, *RESULT_COLUMNS), expected)


def test_empty_tables(spark):
    result = classify_urls(
        table(spark, [(1, "http://a.test/")], PAGES), table(spark, [], RULES)
    )
    assert rows(result, *RESULT_COLUMNS) == [(1, "a.test", "/", None, "allow")]
    assert (
        classify_urls(table(spark, [], PAGES), table(spark, VALID_RULES, RULES)).count()
        == 0
    )


def test_url_verdicts_report_matches_sql_without_python_udfs_or_reading_html(
    spark, sample_dir
):
    result = queries.url_verdicts(spark, sample_dir)
    assert same(
        rows(result, *RESULT_COLUMNS),
        fetch_sql_rows(sample_dir, "pages", load_sql_spec(queries.url_verdicts)),
    )
    assert not re.search("Python|Arrow|Pandas|html", physical_plan(result))
