import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from funnelmill.llm.queries import token_file_index
from funnelmill.llm.simple8b import SELECTOR_SHIFT, SLOTS, WIDTHS, pack, unpack
from funnelmill.llm.token_files import read_token_files, write_token_files
from funnelmill.llm.tokens import DEFAULT_TOKENIZER, WordEncoder
from tests.comparison import rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)

deterministic_settings = settings(
    database=None, derandomize=True, deadline=None, max_examples=300
)
SNIPPETS = [*" \n\t.,'sta1é \u0085 　\x1c漢🙂", "  ", "'ll", "<|endoftext|>"]


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text(
        encoding="utf-8"
    )
    return WordEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@deterministic_settings
@given(st.lists(st.lists(st.sampled_from(SNIPPETS)).map("".join), min_size=1))
def test_word_encoder_matches_full_text_tokenization(encoders, texts):
    word_encoder, tokenizer = encoders
    ids, offsets = word_encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@deterministic_settings
@given(
    st.lists(st.tuples(st.integers(0, 32), st.integers(1, 300))),
    st.sampled_from([0, 4095, 2**32]),
    st.data(),
)
def test_pack_unpack_round_trips_full_array_and_any_slice(runs, first_escaped_id, data):
    rng = np.random.default_rng(0)
    ids = np.concatenate(
        [[], *[rng.integers(1 << bits, size=count) for bits, count in runs]]
    ).astype(np.uint32)
    packed = pack(ids, first_escaped_id)
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert (
        unpack(packed).tolist() == ids.tolist()
        and unpack(packed, start, stop).tolist() == ids[start:stop].tolist()
    )


@pytest.mark.parametrize("selector", range(2, 15))
def test_each_selector_fills_exactly_one_word(selector):
    (word,) = np.frombuffer(
        pack(np.full(SLOTS[selector], (1 << WIDTHS[selector]) - 2), 2**32).words, "<u8"
    )
    assert word >> SELECTOR_SHIFT == selector


def test_outlier_is_escaped_without_increasing_bit_width():
    packed = pack(np.array([0, 2**32 - 1, 2, *[0] * 27], np.uint32))
    assert (
        packed.words == (3 << 60 | 0x555555555555571).to_bytes(8, "little")
        and packed.escapes == b"\xff" * 4
    )


def test_query_matches_reference_tokenizer(spark, corpus, token_ids):
    doc_ids, texts = zip(
        *sorted(read_stored_rows(corpus, "documents", "doc_id", "text"))
    )
    ids = [np.array([*token_ids(text), 2], "<u4") for text in texts]
    expected = zip(
        doc_ids,
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(zlib.crc32, ids),
    )
    assert rows_of(token_file_index(spark, corpus)) == list(expected)


def test_edge_case_long_and_duplicate_rows_round_trip_in_order_and_by_id_range(
    spark, tmp_path, token_ids
):
    def read_rows(doc_id_range=None) -> list[tuple]:
        stored_rows = rows_of(
            read_token_files(spark, str(tmp_path / "ids"), doc_id_range),
            "start",
            "doc_id",
            "ids",
        )
        return [
            (start, doc_id, np.frombuffer(ids, "<u4").tolist())
            for start, doc_id, ids in stored_rows
        ]

    rows = [
        (None, "first"),
        (-4, "a"),
        (-4, "b"),
        (-4, "b"),
        *enumerate([*EDGE_CASE_TEXTS, prose(1, 220_000), "last"]),
    ]
    write_token_files(
        with_conflicting_columns(documents(spark, rows[::-1])),
        str(tmp_path / "ids"),
        end_id=7,
        shards=3,
    )
    ids = [[*token_ids(text), 7] for _, text in rows]
    expected = list(
        zip(accumulate(map(len, ids), initial=0), [doc_id for doc_id, _ in rows], ids)
    )
    assert read_rows() == expected and read_rows((-4, 6)) == expected[1:11]
    files = sorted((tmp_path / "ids").glob("*.parquet"))
    frames = [
        frame for file in files for frame in pq.read_table(file)["doc_ids"].to_pylist()
    ]
    assert len(files) == 3 and [doc_id for frame in frames for doc_id in frame] == [
        doc_id for doc_id, _ in rows
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path / "ids"), end_id=2)
    assert read_token_files(spark, str(tmp_path / "ids")).isEmpty()
