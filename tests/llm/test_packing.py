import zlib
from itertools import accumulate, groupby
from operator import attrgetter

import numpy as np
import pytest

from funnelmill.errors import InvalidParameter
from funnelmill.llm.arrays import lengths_to_offsets
from funnelmill.llm.differencing import partition_balanced, pack_windows
from funnelmill.llm.packing import assemble_sequences, pack_documents, plan_sequences
from funnelmill.llm.queries import read_packed_segments
from tests.comparison import rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)


def group_contiguous_pieces(segments: list, key_col: str, offset_col: str) -> dict:
    """Group segments by key and assert that each group is contiguous from offset 0."""
    groups = groupby(
        sorted(segments, key=attrgetter(key_col, offset_col)), attrgetter(key_col)
    )
    groups = {key: list(group) for key, group in groups}
    for group in groups.values():
        assert [seg[offset_col] for seg in group] == [
            0,
            *accumulate(seg.length for seg in group[:-1]),
        ]
    return groups


def sequence_lengths(segments: list) -> list[int]:
    return [
        sum(seg.length for seg in group)
        for group in group_contiguous_pieces(segments, "sequence_id", "offset").values()
    ]


def test_differencing_matches_textbook_partitions():
    assert [total for total, _ in partition_balanced([8, 7, 6, 5, 4], 2)] == [14, 16]
    assert [total for total, _ in partition_balanced([8, 7, 6, 5, 4], 3)] == [8, 11, 11]


def test_window_count_increases_until_no_window_overflows():
    assert len(pack_windows([8, 7, 6, 5, 4], capacity=16, most_windows=5)) == 2
    assert len(pack_windows([8, 7, 6, 5, 4], capacity=15, most_windows=5)) == 3
    assert pack_windows([6, 6, 6], capacity=10, most_windows=2) is None


@pytest.mark.parametrize("capacity", [1, 7, 1024])
@pytest.mark.parametrize(
    "lengths",
    [[513] * 40, [1024, 2048], [1], [1023, 1023, 2], list(range(1, 3000, 97))],
)
def test_edge_case_lengths_respect_padding_bound(lengths, capacity):
    offsets = lengths_to_offsets(lengths)
    split_points, sequences = plan_sequences(offsets, capacity, padding=0)
    assert set(offsets) <= set(split_points) and sorted(
        np.concatenate(sequences)
    ) == list(range(len(split_points) - 1))
    segment_lengths = np.diff(split_points)
    assert len(sequences) == -(-sum(lengths) // capacity) and all(
        segment_lengths[seq].sum() <= capacity for seq in sequences
    )


def test_query_packs_every_token_once_with_low_padding(spark, corpus, token_ids):
    segments = read_packed_segments(spark, corpus).collect()
    by_document = group_contiguous_pieces(segments, "doc_id", "start")
    lengths = sequence_lengths(segments)
    assert max(lengths) <= 1024 and sum(lengths) >= 0.989 * 1024 * len(lengths)
    for doc_id, text in read_stored_rows(corpus, "documents", "doc_id", "text"):
        ids, doc_segments = np.array([*token_ids(text), 0], "<u4"), by_document.pop(
            doc_id
        )
        assert (
            {seg.doc_tokens for seg in doc_segments}
            == {len(ids)}
            == {sum(seg.length for seg in doc_segments)}
        )
        assert all(
            seg.ids_crc32 == zlib.crc32(ids[seg.start : seg.start + seg.length])
            for seg in doc_segments
        )
    assert not by_document


def test_packing_of_edge_case_and_long_texts_is_independent_of_partitioning(
    spark, token_ids
):
    texts = [*EDGE_CASE_TEXTS, prose(1, 220_000), *[prose(2, 30)] * 20]
    docs_df = with_conflicting_columns(documents(spark, enumerate(texts)))
    segments, coalesced = (
        pack_documents(df, 512, 9, pool_bytes=600_000).collect()
        for df in (docs_df, docs_df.coalesce(1))
    )
    assert (
        sorted(segments) == sorted(coalesced) and max(sequence_lengths(segments)) <= 512
    )
    reassembled = [
        b"".join(seg.ids for seg in group)
        for group in group_contiguous_pieces(segments, "doc_id", "start").values()
    ]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in reassembled] == [
        [*token_ids(text), 9] for text in texts
    ]


@pytest.mark.parametrize("rows, ids", [(3, [5, 5, 5, 1, 1, 1]), (4, [5, 5, 5, 5])])
def test_duplicate_rows_and_null_ids_are_packed_and_padded_unless_length_is_power_of_two(
    spark, rows, ids
):
    segments_df = pack_documents(
        documents(spark, [(1, None), (1, None), (None, ""), (None, "")][:rows]),
        6,
        end_id=5,
    )
    sequences = rows_of(
        assemble_sequences(segments_df, 6, pad_id=1), "n_tokens", "offsets", "ids"
    )
    assert sequences == [(rows, list(range(rows)), np.array(ids, "<u4").tobytes())]


def test_empty_input_returns_no_segments_and_zero_capacity_raises(spark):
    assert pack_documents(documents(spark, []), 8, 0).isEmpty()
    with pytest.raises(InvalidParameter):
        pack_documents(documents(spark, []), 0, 0)
