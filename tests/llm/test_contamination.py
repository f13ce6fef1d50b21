import re
from random import Random

import pyarrow as pa
import pytest

from funnelmill.llm.contamination import drop_contaminated, find_contamination, winnow
from funnelmill.llm.queries import benchmark_overlap
from funnelmill.llm.words import ASCII_WHITESPACE, ngram_hashes, split_words
from funnelmill.sql_specs import load_sql_spec
from tests.comparison import assert_same_rows, rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_matches_corpus_sql,
    documents,
    ngrams,
    prose,
    with_conflicting_columns,
)


@pytest.fixture
def items(spark):
    return lambda rows: with_conflicting_columns(
        documents(spark, rows).withColumnRenamed("doc_id", "item_id")
    )


def reference_contamination(
    doc_id: int | None, text: str | None, benchmark: list[tuple]
) -> tuple:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    item_ids_by_ngram = {}
    for item_id, item_text in benchmark:
        for ngram in ngrams(
            tokenize(item_text), max(min(len(tokenize(item_text)), 13), 1)
        ):
            item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    for length in set(map(len, item_ids_by_ngram)):
        for start, ngram in enumerate(ngrams(words, length)):
            if ngram in item_ids_by_ngram:
                hit_positions.update(range(start, start + length))
                matched_ids |= item_ids_by_ngram[ngram]
    return (
        doc_id,
        len(words),
        len(hit_positions),
        sorted(hit_positions),
        sorted(map(str, matched_ids - {None})),
        0 < 20 * len(hit_positions) >= len(words),
    )


def test_benchmark_overlap_matches_sql_spec(spark, corpus):
    assert_matches_corpus_sql(
        benchmark_overlap(spark, corpus), load_sql_spec("benchmark_overlap"), corpus
    )


def test_finds_all_shared_ngrams_for_edge_case_short_and_repetitive_items(
    spark, items, at_scale
):
    rng, words = Random(1), prose(1, 60).split()
    benchmark = [
        (10, prose(1, 60)),
        (10, prose(1, 60)),
        (9, prose(1, 20)),
        (None, prose(2, 13)),
        (3, "ha " * 20),
    ]
    benchmark += [
        (4, prose(4, 200, 2)),
        (5, prose(5, 12)),
        (6, prose(6, 8)),
        *enumerate(EDGE_CASE_TEXTS, start=20),
    ]
    excerpts = [
        " ".join(words[start : start + rng.randrange(11, 16)]) for start in range(48)
    ]
    texts = [
        f"{prose(50 + n, n)}, {excerpt}! {prose(-n, n % 3)}"
        for n, excerpt in enumerate(excerpts)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        prose(2, 13).upper(),
        prose(2, 14),
        "HA-" * 12,
        "ha " * 40,
        prose(5, 11),
        prose(5, 12),
    ]
    texts += [
        *[prose(seed, 90, 2) for seed in range(30, 50)],
        f"{prose(7, 220_000)} {prose(6, 8)}",
    ]
    rows = [*enumerate(texts), (20, texts[20]), (20, "ha " * 13), (None, prose(1, 30))]
    result_df = find_contamination(
        with_conflicting_columns(documents(spark, rows)), items(benchmark)
    )
    positions_df = result_df.selectExpr(
        "*",
        "flatten(transform(spans, span -> sequence(span.start, span.end - 1))) AS hit",
    )
    actual = positions_df.select(
        "doc_id", "n_words", "n_hit", "hit", "items", "contaminated"
    ).collect()
    assert_same_rows(actual, [reference_contamination(*row, benchmark) for row in rows])


def test_winnowing_keeps_two_in_seven_fingerprints():
    words = split_words(pa.array([prose(1, 20_000)]), ASCII_WHITESPACE)
    assert len(winnow(words, ngram_hashes(words, 8), 13, 8)) / 20_000 == pytest.approx(
        2 / 7, abs=0.01
    )


def test_drops_documents_with_at_least_five_percent_overlap(spark, items):
    item_text = prose(1, 13)
    rows = [
        (1, f"{item_text} {prose(2, 247)}"),
        (2, f"{item_text} {prose(2, 248)}"),
        (3, None),
        (None, item_text),
    ]
    documents_df = with_conflicting_columns(documents(spark, rows))
    clean_df = drop_contaminated(documents_df, items([(1, item_text)]))
    assert clean_df.columns == documents_df.columns and rows_of(clean_df, "doc_id") == [
        (2,),
        (3,),
    ]


def test_handles_empty_documents_or_benchmark(spark, items):
    assert find_contamination(documents(spark, []), items([(1, "a")])).isEmpty()
    assert rows_of(
        find_contamination(documents(spark, [(1, "a")]), items([])),
        "n_hit",
        "contaminated",
    ) == [(0, False)]
