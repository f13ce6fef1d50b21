"""URL filtering with pattern rules indexed by their rarest literal token.

Each rule is indexed under one token that every matching URL must contain: the one with the lowest document
frequency in the corpus. URLs are joined to the index on token, and only these candidate rules have their regex
evaluated, so a million rules cost little more per URL than ten. Only DataFrame functions are used.

Patterns are matched against host, path and query, using Adblock-style filter syntax:

- Leading ``||``: the start of the host, or of any of its labels.
- ``*``: any sequence of characters.
- ``^``: one character other than an ASCII letter or digit, or the start or end.
- Trailing ``|``: the end.

All other characters match literally, and hosts are lowercased.
"""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    from_json,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    struct,
    substring_index,
    when,
)

from funnelmill.llm.corpus import checkpoint_to_parquet
from funnelmill.llm.urls import ascii_lower, url_host, url_path, url_query
from funnelmill.operators.skew import find_hot_keys, skew_join
from funnelmill.session import single_row_df, written

ALLOW, BLOCK = "allow", "block"
RULE_COLUMNS = ("pattern", "verdict", "site")
RULE_SCHEMA = ", ".join(f"{name}: string" for name in RULE_COLUMNS)
TOKEN_REGEX = "[A-Za-z0-9]+"
# A pattern token with a literal or an anchor on both sides, so it can only match a complete URL token.
WHOLE_TOKEN_REGEX = "(?<=[^A-Za-z0-9*])[A-Za-z0-9]++(?=[^*])"
# Sentinel token added to every URL. Rules without a whole token are indexed under it.
MATCH_ALL_TOKEN = ""
# Lazily match any leading subdomain labels.
SUBDOMAIN_REGEX = r"(?:[^/?]*?\.)??"

# Keywords and patterns for gambling, pharma spam, adult content, advertising, piracy and pages without prose.
BLOCKED_WORDS = (
    *("casino", "casinos", "bets", "betting", "poker", "slots", "jackpot"),
    *("pills", "viagra", "cialis"),
    *("porn", "xxx", "escort"),
    *("ads", "adserver", "clicktrack"),
    *("warez", "keygen", "torrent", "malware", "phishing"),
)
BLOCKED_PATTERNS = (
    *[f"^{word}^" for word in BLOCKED_WORDS],
    *(
        "||adult-",
        "||tracker.",
        "/wp-admin/",
        "/wp-login.php^",
        "/checkout^",
        "^add-to-cart=",
        ".exe|",
        ".apk|",
    ),
)


def build_rule_table(
    spark: SparkSession,
    sites: Iterable[tuple[str, str]] = (),
    patterns: Iterable[tuple[str, str]] = (),
) -> DataFrame:
    """Build a rules DataFrame from ``(verdict, site)`` and ``(verdict, pattern)`` pairs.

    A site, such as ``example.org/docs/``, matches that host and its subdomains by path prefix. A site without
    a path matches any path. Its host is case-insensitive, and all of its characters are treated literally.
    The rules are embedded in the query plan, so load long lists from a file instead.
    """
    rules = [(f"||{site}", verdict, site) for verdict, site in sites] + [
        (p, verdict, None) for verdict, p in patterns
    ]
    rules_json = lit(json.dumps([dict(zip(RULE_COLUMNS, rule)) for rule in rules]))
    return single_row_df(spark).select(
        inline(from_json(rules_json, f"array<struct<{RULE_SCHEMA}>>"))
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path`` and ``verdict``, with the matched ``pattern`` and ``site``.

    ``rules`` can be any size and has ``pattern``, ``verdict`` and ``site`` (null for general patterns).
    Site rules take precedence over general patterns, then the longest pattern wins, and ties resolve to ``block``.
    Unmatched URLs get the ``default`` verdict.

    A null or empty URL, or one without ``://``, has an empty host and path. Long URLs are never truncated.
    Duplicate rows and rows with a null id each get a result. Rules are deduplicated, and those missing a
    pattern or verdict are dropped. Either input may be empty. Other columns are ignored.
    """
    url = col("url")
    url_parts = (
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        url_query(url).alias("query"),
    )
    urls = written(
        pages.select("page_id", *url_parts, monotonically_increasing_id().alias("row"))
    )
    addresses = urls.select("row", concat("host", "path", "query").alias("address"))
    tokens = addresses.withColumn(
        "token", explode(_extract_tokens(col("address"), TOKEN_REGEX))
    )

    rule_index = index_rules(rules, tokens.groupBy("token").count())
    candidates = skew_join(
        tokens,
        rule_index,
        "token",
        find_hot_keys(tokens, "token", tokens.count()),
        "inner",
    )
    precedence = struct(
        col("site").isNotNull(),
        length("pattern"),
        col("verdict") == BLOCK,
        *RULE_COLUMNS,
    )
    best_matches = (
        candidates.where(rlike("address", "regex"))
        .groupBy("row")
        .agg(F.max(precedence).alias("winner"))
    )
    verdict = coalesce("winner.verdict", lit(default)).alias("verdict")
    return urls.join(best_matches, "row", "left").select(
        "page_id", "host", "path", verdict, "winner.pattern", "winner.site"
    )


def index_rules(rules: DataFrame, token_counts: DataFrame) -> DataFrame:
    """Return each rule with its ``regex`` and its rarest ``token`` in ``token_counts``; ties go to the longest."""
    valid_rules = rules.select(*RULE_COLUMNS).where(
        (col("pattern") != "") & col("verdict").isNotNull()
    )
    host = ascii_lower(substring_index("site", "/", 1))
    path = regexp_extract("site", "(?s)/.*", 0)
    rule_text = coalesce(concat(lit("^"), host, lit("^"), path), "pattern")
    rule_tokens = checkpoint_to_parquet(
        valid_rules.withColumn(
            "token", explode(_extract_tokens(rule_text, WHOLE_TOKEN_REGEX))
        )
    )
    sort_key = struct(coalesce("count", lit(0)), -length("token"), "token")
    return written(
        skew_join(
            rule_tokens.rows, token_counts, "token", rule_tokens.hot_keys("token")
        )
        .groupBy(*RULE_COLUMNS)
        .agg(F.min(sort_key)["token"].alias("token"))
        .withColumn(
            "regex", coalesce(_site_regex(host, path), _pattern_regex(col("pattern")))
        )
    )


def _extract_tokens(text: Column, token_regex: str) -> Column:
    return array_union(
        regexp_extract_all(text, lit(token_regex), 0), array(lit(MATCH_ALL_TOKEN))
    )


def _site_regex(host: Column, path: Column) -> Column:
    host, path = (regexp_replace(part, r"\p{Punct}", r"\\$0") for part in (host, path))
    return concat(lit(rf"\A{SUBDOMAIN_REGEX}"), host, lit("(?![^/?])"), path)


def _pattern_regex(pattern: Column) -> Column:
    """Convert a pattern to a regex. Each segment between wildcards is an atomic group, so matching stays linear."""
    escaped = regexp_replace(
        regexp_replace(pattern, r"\A\|\||\|\z", ""), r"[\p{Punct}&&[^*^]]", r"\\$0"
    )
    body = replace(
        regexp_replace(escaped, r"\*+", ")(?>.*?"),
        lit("^"),
        lit(r"(?:\A|[^A-Za-z0-9]|\z)"),
    )
    prefix = when(pattern.startswith("||"), SUBDOMAIN_REGEX).otherwise(".*?")
    return concat_ws(
        "",
        lit(r"(?s)\A(?>"),
        prefix,
        body,
        when(pattern.endswith("|"), r"\z"),
        lit(")"),
    )
