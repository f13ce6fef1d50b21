"""Tests for URL filtering. All URLs are synthetic."""

import random
import re

import pytest

from funnelmill.llm.queries import SITE_RULES, url_verdicts
from funnelmill.llm.url_filter import (
    ALLOW,
    BLOCK,
    BLOCKED_PATTERNS,
    index_rules,
    classify_urls,
    build_rule_table,
)
from tests.comparison import assert_same_rows, rows_of
from tests.llm.corpora import read_stored_rows, with_conflicting_columns
from tests.scale import get_physical_plan
from tests.tables import make_df

URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "http://org",
    "http://org/",
    "http://notorg/",
    "http://example.org?/es/",
]
URLS += [
    "HTTP://A.Example.ORG/es/x?y#z",
    "http://example.org/ES/",
    "http://myexample.org/es/",
]
URLS += [
    "http://example.org/en/17",
    "http://example.org:80/es/",
    "http://x.net/example.org/es/",
]
URLS += [
    "a?u=http://É.com/de/://b",
    "http://a\n.com/fr/\n",
    "http://a.net/" + "long/" * 50_000 + "casino",
]
URLS += [
    "http://casino.com/fr/",
    "http://my-casino.net/",
    "http://casinos1.net/",
    "http://a.net/#casino",
]
URLS += [
    f"http://a.net/{path}"
    for path in ("b.exe", "b.exes", "x/banner12/y.gif", "?q=(a+b)\\E", "tie")
]
PATTERNS = [
    (BLOCK, pattern)
    for pattern in (
        "^casino^",
        ".exe|",
        "/banner*/*.gif",
        "(a+b)\\E",
        "tie",
        "||a.net/x",
    )
]
PATTERNS += [(ALLOW, "tie"), (ALLOW, "||my-casino.net^"), (BLOCK, "tie")]


@pytest.fixture
def pages(spark):
    return lambda rows: make_df(
        spark, {"page_id": "bigint", "url": "string"}, rows
    ).repartition(3)


def reference_url_filter(
    page_id: int | None, url: str | None, patterns: list[tuple[str, str]]
) -> tuple:
    host, path, query = re.match(
        r"([^/?#]*)([^?#]*)([^#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    regex_by_symbol = {
        "||": r"\A([^/?]*\.)?",
        "|": r"\Z",
        "*": ".*",
        "^": r"(\A|[^A-Za-z0-9]|\Z)",
    }

    def matches_site(site: str) -> bool:
        domain, _, path_prefix = site.partition("/")
        return f".{host}".endswith(f".{domain}") and path.startswith(f"/{path_prefix}")

    def matches_pattern(pattern: str) -> bool:
        regex = "".join(
            regex_by_symbol.get(symbol, re.escape(symbol))
            for symbol in re.findall(r"\|\||.", pattern)
        )
        return bool(re.search(regex, host + path + query, re.DOTALL))

    matches = [
        (2, len(site), verdict, site)
        for verdict, site in SITE_RULES
        if matches_site(site)
    ]
    matches += [
        (1, len(pattern), verdict, None)
        for verdict, pattern in set(patterns)
        if matches_pattern(pattern)
    ]
    *_, verdict, site = max(matches, default=(ALLOW, None))
    return page_id, host, path, site, verdict


def test_query_matches_brute_force_without_python_udfs_or_cross_joins(spark, corpus):
    result_df = url_verdicts(spark, corpus)
    patterns = [(BLOCK, pattern) for pattern in BLOCKED_PATTERNS]
    expected = [
        reference_url_filter(*row, patterns)
        for row in read_stored_rows(corpus, "pages", "page_id", "url")
    ]
    assert_same_rows(result_df.drop("pattern").collect(), expected)
    assert not re.search(
        "Python|Arrow|NestedLoop|Cartesian", get_physical_plan(result_df)
    )


def test_edge_case_long_and_duplicate_urls_match_brute_force(spark, pages, at_scale):
    rows = [*enumerate(URLS), (8, URLS[8]), (8, URLS[9]), (None, URLS[11])]
    rules_df = build_rule_table(
        spark, SITE_RULES, [*PATTERNS, (BLOCK, None), (BLOCK, ""), (None, "a")]
    )
    result_df = classify_urls(
        with_conflicting_columns(pages(rows)), with_conflicting_columns(rules_df)
    )
    actual = result_df.select("page_id", "host", "path", "site", "verdict").collect()
    assert_same_rows(actual, [reference_url_filter(*row, PATTERNS) for row in rows])


def test_random_patterns_match_brute_force(spark, pages):
    rng = random.Random(1)

    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    raw_patterns = [
        rng.choice(["", "||"])
        + random_string("aabb./**^", 3, 8)
        + rng.choice(["", "|"])
        for _ in range(60)
    ]
    patterns = [(rng.choice([ALLOW, BLOCK]), pattern) for pattern in raw_patterns]
    rows = [
        (page_id, "http://" + random_string("aabb./?", 0, 12)) for page_id in range(600)
    ]
    result_df = classify_urls(
        pages(rows), build_rule_table(spark, SITE_RULES, patterns)
    )
    expected = [reference_url_filter(*row, patterns) for row in rows]
    assert_same_rows(
        result_df.select("page_id", "host", "path", "site", "verdict").collect(),
        expected,
    )
    assert {row[-1] for row in expected} == {ALLOW, BLOCK}


def test_wildcards_avoid_catastrophic_backtracking_on_long_urls(spark, pages):
    repetitive_url = "http://a.net" + "/ad" * 100_000
    rules_df = build_rule_table(spark, patterns=[(BLOCK, "/ad*/*/*.gif")])
    result_df = classify_urls(
        pages([(1, repetitive_url), (2, f"{repetitive_url}.gif")]), rules_df
    )
    assert rows_of(result_df, "page_id", "verdict") == [(1, ALLOW), (2, BLOCK)]


def test_site_rules_are_literal_and_match_whole_host_labels_case_insensitively(
    spark, pages
):
    site_by_url = {
        "example.org": "example.org",
        "a.example.org?q": "example.org",
        "example.org/x": "example.org",
    }
    site_by_url |= {"b.net/X1": "B.net/X", "c.net/a*b^|c": "c.net/a*b^|"}
    site_by_url |= dict.fromkeys(
        [
            "example.organic.net/",
            "example.org.net/",
            "b.net/x",
            "c.net/a-b",
            "c.net/a*b",
        ]
    )
    rules_df = build_rule_table(
        spark, [(BLOCK, site) for site in site_by_url.values() if site]
    )
    result_df = classify_urls(
        pages([(page_id, f"http://{url}") for page_id, url in enumerate(site_by_url)]),
        rules_df,
    )
    assert rows_of(result_df, "page_id", "site") == list(
        enumerate(site_by_url.values())
    )


def test_rule_is_indexed_by_its_rarest_complete_token(spark):
    counts_df = make_df(
        spark,
        {"token": "string", "count": "bigint"},
        [("", 99), ("org", 50), ("en", 9), ("shop", 20)],
    )
    expected = {
        "||shop.org/en/1": "en",
        "||shop.org/en": "shop",
        "/new/org/": "new",
        "*en*org^": "",
    }
    index_df = index_rules(
        build_rule_table(spark, patterns=[(BLOCK, pattern) for pattern in expected]),
        counts_df,
    )
    assert dict(rows_of(index_df, "pattern", "token")) == expected


def test_handles_empty_pages_or_rules(spark, pages):
    assert classify_urls(pages([]), build_rule_table(spark, SITE_RULES)).isEmpty()
    assert rows_of(
        classify_urls(pages([(1, "http://a/")]), build_rule_table(spark), BLOCK),
        "verdict",
    ) == [(BLOCK,)]
