from collections import Counter
from itertools import chain, pairwise
from random import Random

from pyspark.sql.functions import lit, xxhash64

from funnelmill.llm.line_runs import (
    delete_repeated_lines,
    drop_repeated_lines,
    find_repeated_runs,
)
from funnelmill.llm.queries import deduplicated_lines
from funnelmill.llm.suffix_array import (
    find_longest_previous_matches,
    rank_by_prefix_doubling,
    build_suffix_array,
)
from tests.comparison import rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.scale import get_physical_plan
from tests.tables import make_df


def reference_longest_previous_matches(sequences: list[list]) -> list[list[int]]:
    """Compute by brute force the length of the longest run at each position that also starts at an earlier one."""
    seen, matches = set(), []
    for sequence in sequences:
        matches.append([])
        for start in range(len(sequence)):
            runs = {
                tuple(sequence[start : end + 1]) for end in range(start, len(sequence))
            }
            matches[-1].append(len(runs & seen))
            seen |= runs
    return matches


def make_symbol_df(spark, sequences: list[list[int]]):
    rows = [
        (doc_id, *entry)
        for doc_id, values in enumerate(sequences)
        for entry in enumerate(values)
    ]
    df = make_df(spark, {"doc_id": "bigint", "position": "int", "check": "int"}, rows)
    return df.withColumns({"hash": xxhash64("check"), "text_hash": lit(0)})


def test_query_matches_brute_force_without_python_udfs(spark, corpus):
    rows = sorted(read_stored_rows(corpus, "documents", "doc_id", "text"))
    doc_lines = [text.split("\n") for _, text in rows]
    expected = []
    doc_keys = [[line.strip() for line in lines] for lines in doc_lines]
    doc_freq = Counter(line for keys in doc_keys for line in set(keys))
    for (doc_id, _), lines, keys, matches in zip(
        rows, doc_lines, doc_keys, reference_longest_previous_matches(doc_keys)
    ):
        runs = [range(start, start + match) for start, match in enumerate(matches)]
        deleted = {
            pos
            for run in runs
            if sum(len(keys[pos]) for pos in run) >= 50
            for pos in run
        }
        deleted |= {
            pos
            for pos, match in enumerate(matches)
            if match and doc_freq[keys[pos]] >= 5
        }
        expected.append(
            (
                doc_id,
                "\n".join(line for pos, line in enumerate(lines) if pos not in deleted),
                len(deleted),
            )
        )
    result_df = deduplicated_lines(spark, corpus)
    assert rows_of(
        result_df, "doc_id", "text", "n_deleted"
    ) == expected and "Python" not in get_physical_plan(result_df)


def test_ranks_match_suffix_array_positions(spark):
    suffixes_df = build_suffix_array(
        rank_by_prefix_doubling(
            make_symbol_df(spark, [list(b"bananaba"), list(b"anaba")])
        )
    )
    rows = rows_of(suffixes_df, "doc_id", "position", "symbol", "rank")
    suffixes = [
        [symbol for d, p, symbol, _ in rows if d == doc_id and p >= position]
        for doc_id, position, *_ in rows
    ]
    assert [rank for *_, rank in rows] == [
        sorted(suffixes).index(suffix) for suffix in suffixes
    ] and len(rows) == 13


def test_longest_matches_equal_brute_force_across_many_blocks(
    spark, monkeypatch, at_scale
):
    monkeypatch.setattr("funnelmill.llm.suffix_array.BLOCK_PARTS", 4)
    rng = Random(1)
    sequences = [
        rng.choices([1, 1, 1, 2, 3, 100 + n], k=rng.randrange(1, 25)) for n in range(80)
    ]
    sequences += [list(range(10, end)) for end in range(11, 40, 2)] + [
        [1] * 45,
        [1, 2] * 15,
        *[sequences[0]] * 30,
    ]
    rng.shuffle(sequences)
    actual = rows_of(
        find_longest_previous_matches(make_symbol_df(spark, sequences)),
        "doc_id",
        "position",
        "match",
    )
    symbols = list(chain(*sequences))
    matches = chain(*reference_longest_previous_matches(sequences))
    expected = [
        match for symbol, match in zip(symbols, matches) if symbols.count(symbol) > 1
    ]
    assert [match for *_, match in actual] == expected


def test_repeated_runs_are_maximal_and_may_overlap(spark):
    texts = ["\n".join(lines) for lines in ("abcd", "cdef", "xabcdefyab")]
    runs_df = find_repeated_runs(documents(spark, enumerate(texts)), min_chars=3)
    assert rows_of(runs_df, "doc_id", "start", "end") == [(2, 1, 5), (2, 3, 7)]


def test_drops_repeated_runs_but_keeps_first_occurrences_and_short_lines(spark):
    menu = "Home and garden\nNews of the day\nAbout this site\nLegal"
    passage = prose(1, 60)
    long = prose(2, 220_000)
    short_lines = "\n".join(
        f"{first} {second}" for first, second in pairwise(prose(3, 20_000).split())
    )
    cases = [
        (None, passage, passage),
        (1, f"one\n{menu}\n{passage}", f"one\n{menu}\n{passage}"),
        (2, f"{menu}\ntwo", "two"),
        (2, f"{menu}\ntwo", "two"),
        (3, menu.replace("\n", " \r\n\n\t") + "\n\nthree\n", "three\n"),
        (4, "Home and garden\nNews of the day\nAbout this site\nfour\nLegal", None),
        (5, f"five\n{passage}\nEnd.", "five\nEnd."),
        (6, f"five\n{passage}\nEnd.", ""),
        (7, f"{long}\nseven\n{long}", f"{long}\nseven"),
        (8, f"{short_lines}\n{passage}", short_lines),
        *[
            (doc_id, text, text)
            for doc_id, text in enumerate(EDGE_CASE_TEXTS, start=10)
        ],
    ]
    df = with_conflicting_columns(documents(spark, [case[:2] for case in cases]))
    expected = [
        (doc_id, text if remaining is None else remaining)
        for doc_id, text, remaining in cases
        if doc_id != 6
    ]
    deduped_df = drop_repeated_lines(df)
    assert (
        deduped_df.columns == df.columns
        and rows_of(deduped_df, "doc_id", "text") == expected[1:] + expected[:1]
    )


def test_deduplicates_short_runs_shared_by_many_documents(spark, at_scale):
    rows = [(n, f"Log in\nMenu\n{prose(n, 9)}\nShare this") for n in range(60)]
    expected = [(*rows[0], 0), *[(n, prose(n, 9), 3) for n in range(1, 60)]]
    assert rows_of(delete_repeated_lines(documents(spark, rows))) == expected


def test_short_line_threshold_uses_document_frequency_not_occurrence_count(spark):
    rare = [(n, f"Yes.\n{prose(n, 9)}\nYes.") for n in range(4)]
    common = [(n, f"{prose(n, 9)}\nTop") for n in range(4, 9)]
    result_df = delete_repeated_lines(
        documents(spark, [*rare, *rare, *common, (None, "Yes.")])
    )
    assert rows_of(result_df.where("n_deleted > 0")) == [
        (n, prose(n, 9), 1) for n in range(5, 9)
    ]


def test_deduplicates_line_repeated_thousands_of_times_in_one_document(spark):
    result_df = delete_repeated_lines(
        documents(spark, [(1, "\n".join(["again"] * 5000))])
    )
    assert rows_of(result_df) == [(1, "again", 4999)]


def test_empty_input_returns_no_rows(spark):
    assert delete_repeated_lines(documents(spark, [])).isEmpty()
