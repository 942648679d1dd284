"""Tests for the range join between URLs and rules against a brute-force reference."""

import random
import re

import pytest

from firmscope.frames import create_literal_df
from firmscope.llm import queries, queries_sql
from firmscope.llm.url_filter import classify_urls
from tests.llm.corpus import (
    ascii_lower,
    assert_agrees_with_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

EDGE_CASE_PAGES = [
    (None, "http://a.b/x"),
    (None, None),
    (9001, ""),
    (9002, "a.b/x"),
    (9003, "://"),
    (9004, "http://A.B?next=http://b/x"),
    (9004, "http://A.B?next=http://b/x"),
    (9004, "http://a.b:80/x#y"),
    (9005, "http://É.b./\U0010ffff\n"),
    (9006, f"http://{'a.' * 5000}b/{'x' * 200_000}"),
]


def reference_filter_result(url: str | None, rules: list[tuple]) -> tuple:
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (ascii_lower(parts[1]), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(rule_host + path_prefix), len(rule_host), rule_host + path_prefix, verdict)
        for verdict, rule_host, path_prefix in (
            (v, ascii_lower(h), p or "") for v, h, p in rules if None not in (v, h)
        )
        if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
    ]
    return host, path, *(max(matching_rules)[2:] if matching_rules else (None, "allow"))


def assert_matches_reference(spark, pages: list[tuple], rules: list[tuple]) -> None:
    classified_df = classify_urls(
        with_conflicting_columns(
            create_literal_df(spark, pages, "page_id long, url string")
        ),
        with_conflicting_columns(
            create_literal_df(spark, rules, "verdict string, host string, path string")
        ),
    )
    assert_same_rows(
        classified_df,
        [(page_id, *reference_filter_result(url, rules)) for page_id, url in pages],
    )


def test_deeply_nested_and_tied_rules(spark):
    rng = random.Random(0)

    def generate_host() -> str:
        return ".".join(
            rng.choices(["a", "b", "ab", "a-b", "B", "É"], k=rng.randint(1, 4))
        )

    def generate_path() -> str:
        return "/" + "".join(
            rng.choices(["x", "y", "/", "\U0010ffff"], k=rng.randint(0, 4))
        )

    rules = [
        (rng.choice(["allow", "block"]), generate_host(), generate_path())
        for _ in range(300)
    ]
    rules += [(("allow", "block")[n % 2], "deep.b", "/" + "x" * n) for n in range(70)]
    rules += [
        ("allow", "a.b", None),
        ("block", "A.b", ""),
        ("block", None, "/"),
        (None, "b", "/"),
    ]
    pages = [
        (n, f"https://{generate_host()}{generate_path()}") for n in range(600)
    ] + EDGE_CASE_PAGES
    pages += [(n, "http://www.deep.b/" + "x" * (n % 75)) for n in range(600, 900)]
    assert_matches_reference(spark, pages, rules)


@pytest.mark.parametrize(
    ("pages", "rules"), [([], queries.URL_RULES), (EDGE_CASE_PAGES, [])]
)
def test_handles_empty_pages_or_rules(spark, pages, rules):
    assert_matches_reference(spark, pages, rules)


def test_query_matches_sql(spark, sample):
    assert_agrees_with_sql(
        queries.url_verdicts(spark, sample), sample, queries_sql.URL_VERDICTS
    )
