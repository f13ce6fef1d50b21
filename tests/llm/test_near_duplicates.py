from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from funnelmill.errors import InvalidParameter
from funnelmill.llm.chunks import map_groups
from funnelmill.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from funnelmill.llm.queries import near_duplicate_groups
from funnelmill.llm.shingles import SimilarityConfig, min_max_signatures, shingle_sets
from funnelmill.sql_specs import load_sql_spec
from tests.comparison import assert_same_rows, rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_matches_corpus_sql,
    split_on_whitespace,
    documents,
    ngrams,
    prose,
    with_conflicting_columns,
)


def reference_near_duplicates(rows: list[tuple], shingle_words: int) -> list[tuple]:
    tokenized = [
        (doc_id, split_on_whitespace(ascii_lower(text))) for doc_id, text in rows
    ]
    doc_shingles = [
        (doc_id, set(ngrams(words, max(min(shingle_words, len(words)), 1))))
        for doc_id, words in tokenized
    ]
    component = {doc_id: doc_id for doc_id, _ in doc_shingles}
    for (left_id, left), (right_id, right) in combinations(doc_shingles, 2):
        if (
            left
            and None not in (left_id, right_id)
            and 100 * len(left & right) >= 80 * len(left | right)
        ):
            low, high = sorted((component[left_id], component[right_id]))
            component = {
                doc_id: low if root == high else root
                for doc_id, root in component.items()
            }
    return [
        (doc_id, len(shingles), component[doc_id], component[doc_id] == doc_id)
        for doc_id, shingles in doc_shingles
    ]


def apply_random_edits(text: str, n_edits: int, rng: Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def test_query_matches_sql_spec(spark, corpus):
    assert_matches_corpus_sql(
        near_duplicate_groups(spark, corpus),
        load_sql_spec("near_duplicate_groups"),
        corpus,
    )


def test_groups_match_brute_force_for_clusters_chains_and_shared_passages(
    spark, monkeypatch, at_scale
):
    monkeypatch.setattr("funnelmill.llm.near_duplicates.BLOCK_SHINGLES", 4000)
    rng, chain = Random(1), [prose(1, 100)]
    for _ in range(30):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    near_threshold = [
        apply_random_edits(prose(2 + n % 8, 120), rng.randrange(1, 4), rng)
        for n in range(80)
    ]
    large_cluster = [
        apply_random_edits(prose(20, 150), rng.randrange(5), rng) for _ in range(120)
    ]
    overlapping = [
        f"{prose(30, 100)} {prose(100 + n, rng.randrange(5, 60))}" for n in range(50)
    ]
    long_text = prose(40, 220_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *chain,
        *near_threshold,
        *large_cluster,
        *overlapping,
        "A b",
        "a  B",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts, start=-20),
        (None, chain[0]),
        (5, texts[25]),
        (1000, chain[3]),
        (1000, large_cluster[0]),
    ]
    expected = reference_near_duplicates(rows, 5) + reference_near_duplicates(
        long_rows := [(2000, long_text), (2001, f"{long_text} more")], 5
    )
    assert_same_rows(
        group_near_duplicates(
            with_conflicting_columns(documents(spark, rows + long_rows))
        ).collect(),
        expected,
    )


@pytest.mark.parametrize("shortened_copies", [0, 1])
def test_avoids_all_pairs_comparison_for_variants_of_one_document(
    spark, monkeypatch, shortened_copies
):
    def map_groups_spy(tiled_df, *args):
        tiled_row_counts.append(tiled_df.count())
        return map_groups(tiled_df, *args)

    monkeypatch.setattr("funnelmill.llm.near_duplicates.map_groups", map_groups_spy)
    monkeypatch.setattr("funnelmill.llm.near_duplicates.BLOCK_SHINGLES", 4000)
    rng = Random(1)
    original = prose(1, 100)
    tiled_row_counts = []
    texts = [
        *[apply_random_edits(original, 2 + n % 2, rng) for n in range(600)],
        original,
        *[prose(1, 84)] * shortened_copies,
    ]
    rows = list(enumerate(texts))
    assert_same_rows(
        group_near_duplicates(documents(spark, rows)).collect(),
        reference_near_duplicates(rows, 5),
    )
    assert sum(tiled_row_counts) < len(rows)


def test_similarity_threshold_is_inclusive_and_one_row_per_group_is_kept(spark):
    rows = [
        (1, "a b c d e"),
        (1, "a b c d e"),
        (2, "a b c d"),
        (3, "v w x y"),
        (4, "v w x"),
    ]
    rows += [(5, None), (None, "a b c d")]
    df = with_conflicting_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(df, SimilarityConfig(shingle_words=1))
    assert deduped_df.columns == df.columns and rows_of(deduped_df, "doc_id") == [
        (1,),
        (3,),
        (4,),
        (5,),
        (None,),
    ]


def test_min_and_max_hashes_are_unbiased_and_reduce_variance_when_combined():
    words = prose(1, 30).split()
    shingles = shingle_sets(pa.array([" ".join(words[:24]), " ".join(words[6:])]), 1)
    first, second = min_max_signatures(shingles, permutations=20_000, seed=3)
    min_matches, max_matches = (first == second).reshape(2, -1).astype(float)
    assert min_matches.mean() == pytest.approx(0.6, abs=0.015) == max_matches.mean()
    assert np.var((min_matches + max_matches) / 2) < np.var(min_matches) / 2


def test_empty_input_returns_no_rows_and_odd_band_count_raises(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
    with pytest.raises(InvalidParameter):
        SimilarityConfig(bands=3)
