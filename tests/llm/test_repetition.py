from collections import Counter

import pytest

from funnelmill.errors import InvalidParameter
from funnelmill.llm.queries import repetition_coverage
from funnelmill.llm.repetition import (
    MAX_NGRAM_COVERAGE,
    RepetitionLimits,
    drop_repetitive,
    measure_repetition,
)
from tests.comparison import assert_same_rows, rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    split_on_whitespace,
    documents,
    ngrams,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)


def reference_repetition_stats(doc_id: int | None, text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    word_chars = sum(map(len, words))

    def find_covered_positions(length: int) -> set[int]:
        grams = ngrams(words, length)
        gram_counts = Counter(grams)
        return {
            start + offset
            for start, gram in enumerate(grams)
            if gram_counts[gram] > 1
            for offset in range(length)
        }

    duplicate_lines = list((Counter(lines) - Counter(set(lines))).elements())
    line_coverage = sum(map(len, duplicate_lines)) / max(sum(map(len, lines)), 1)
    ngram_coverage = {
        n: sum(len(words[pos]) for pos in find_covered_positions(n))
        / max(word_chars, 1)
        for n in MAX_NGRAM_COVERAGE
    }
    base_failed = len(words) < 50 or 100 * len(find_covered_positions(3)) > 50 * len(
        words
    )
    is_kept = (
        not base_failed
        and line_coverage <= 0.2
        and all(ngram_coverage[n] <= limit for n, limit in MAX_NGRAM_COVERAGE.items())
    )
    counts = (
        len(words),
        word_chars,
        sum(map((text or "").count, "#*$%&|<>")),
        len(duplicate_lines),
        len(find_covered_positions(3)),
    )
    return (
        doc_id,
        *counts,
        base_failed,
        is_kept,
        line_coverage,
        *ngram_coverage.values(),
    )


def test_query_matches_brute_force_and_keeps_high_quality_documents(spark, corpus):
    actual = repetition_coverage(spark, corpus).collect()
    assert_same_rows(
        actual,
        [
            reference_repetition_stats(*row)
            for row in read_stored_rows(corpus, "documents", "doc_id", "text")
        ],
    )
    high_quality_ids = {
        doc_id
        for doc_id, quality in read_stored_rows(corpus, "labels", "doc_id", "quality")
        if quality
    }
    kept_flags = [
        row.kept
        for row in actual
        if row.doc_id in high_quality_ids and not row.base_failed
    ]
    assert sum(kept_flags) >= 0.99 * len(kept_flags) > 0


def test_edge_case_long_and_duplicate_rows_match_brute_force(spark):
    repetitive_texts = [
        prose(seed, 80, vocabulary=2 + seed).replace("ba ", "ba\n")
        for seed in range(12)
    ]
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *repetitive_texts, prose(1, 220_000), "a b", "c a b c"]
        ),
        (3, "one"),
        (None, "a a a a"),
    ]
    stats_df = measure_repetition(with_conflicting_columns(documents(spark, rows)))
    assert_same_rows(
        stats_df.collect(), [reference_repetition_stats(*row) for row in rows]
    )


def test_rejects_documents_with_repeated_passages_or_lines_that_pass_base_rules(spark):
    repeated_passage = f"{prose(1, 20)} {prose(2, 60)} {prose(1, 20)}"
    repeated_lines = "\n".join(f"{'=' * 60}\n{prose(seed, 12)}" for seed in range(6))
    df = with_conflicting_columns(
        documents(
            spark,
            enumerate([prose(3, 50), repeated_passage, repeated_lines, prose(3, 49)]),
        )
    )
    actual = rows_of(measure_repetition(df), "doc_id", "base_failed", "kept")
    assert actual == [
        (0, False, True),
        (1, False, False),
        (2, False, False),
        (3, True, False),
    ]
    assert drop_repetitive(df).collect() == df.where("doc_id = 0").collect()


def test_invalid_utf8_bytes_count_as_one_character_each(spark):
    malformed_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF2062' AS STRING) AS text")
    assert rows_of(measure_repetition(malformed_df), "n_words", "word_chars") == [
        (2, 3)
    ]


def test_empty_input_returns_no_rows_and_invalid_limits_raise(spark):
    assert measure_repetition(documents(spark, [])).isEmpty()
    with pytest.raises(InvalidParameter):
        RepetitionLimits(ngram_coverage={0: 0.5})
