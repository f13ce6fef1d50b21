"""Encode whole texts as token ids, using a tokenizer file from the ``tokenizers`` library."""

import json
import os
import re
import string
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from funnelmill.errors import MissingSetting
from funnelmill.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    flatten_bytes,
)
from funnelmill.llm.words import hash_strings

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Token ids are serialized with this dtype, both between Spark and Python and in user-facing output.
TOKEN_TYPE = np.dtype("<u4")
# A worker clears its cache of words and token ids when it exceeds this size.
MEMORY_BYTES = 24 << 20
SLOTS = 1 << 22

_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer file to the executors. Defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise MissingSetting("name a tokenizer file or set TOKENIZER_DIR")
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def encode(
    tokenizer: Broadcast, texts: pa.Array, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return flat token ids and per-text offsets, appending ``end_id`` to each text. No other special token is added."""
    ids, offsets = _encoder(tokenizer.value).encode(texts)
    # Each call replaces the encoder's cache arrays with larger ones; Arrow's allocator would retain the old buffers.
    pa.default_memory_pool().release_unused()
    return np.insert(ids.astype(TOKEN_TYPE), offsets[1:], end_id), offsets + np.arange(
        len(offsets)
    )


class WordEncoder:
    """Produces the same ids as the underlying tokenizer, but caches the result for each distinct word.

    Texts are split only where the byte-level pre-tokenizer is guaranteed to split them too. Tokenizers
    with other splitting rules receive whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        self._by_word = _splits_at_words(json.loads(tokenizer_json))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._words.nbytes + self._ids.nbytes > MEMORY_BYTES:
            self._forget()
        data, offsets = flatten_bytes(texts)
        is_boundary = (
            _find_safe_boundaries(data)
            if self._by_word
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        dict_encoded = to_binary_array(data, boundaries).dictionary_encode()
        ids_by_word = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return ids_by_word.values.to_numpy(), ids_by_word.offsets.to_numpy()[
            np.searchsorted(boundaries, offsets)
        ].astype(np.int64)

    def _look_up(self, words: pa.BinaryArray) -> pa.ListArray:
        """Return token ids for distinct words, tokenizing cache misses. An equality check detects hash collisions."""
        slots = hash_strings(words) % SLOTS
        cache_indices = self._places[slots]
        is_miss = pc.not_equal(self._words.take(cache_indices), words).to_numpy(
            zero_copy_only=False
        )
        self._places[slots[is_miss]] = cache_indices[is_miss] = len(
            self._words
        ) + np.arange(is_miss.sum())
        self._ids = pa.concat_arrays([self._ids, self._ask(words.filter(is_miss))])
        self._words = pa.concat_arrays([self._words, words.filter(is_miss)])
        return self._ids.take(cache_indices)

    def _ask(self, words: pa.BinaryArray) -> pa.ListArray:
        word_strings = words.view(pa.string()).to_numpy(zero_copy_only=False).tolist()
        ids = []
        counts = []
        # Encode in small batches to limit memory: the tokenizer uses about 100 bytes per output token.
        for start in range(0, len(word_strings), 1024):
            batch = word_strings[start : start + 1024]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            counts += np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            ).tolist()
        return to_list_array(
            np.array(ids, self._id_type), lengths_to_offsets(np.array(counts, np.int64))
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([b""]), self._ask(pa.array([b""]))
        self._places = np.zeros(SLOTS, np.int32)


_encoder = lru_cache(maxsize=1)(WordEncoder)


def _splits_at_words(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not config["model"].get("dropout")
        and not any(
            token["rstrip"] or re.search(r"[\s.,]", token["content"])
            for token in added_tokens
        )
    )


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Flag byte offsets where a space or newline follows known non-whitespace, or a period or comma follows a letter."""
    is_boundary = np.zeros(len(data) + 1, bool)
    lead_byte = data[:-2]
    prev_byte = data[1:-1]
    next_byte = data[2:]
    # Match printable ASCII and U+00C0 to U+07FF, none of which is whitespace.
    is_non_whitespace = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
        (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    )
    is_boundary[2:-1] = is_non_whitespace & (
        (next_byte == ord(" ")) | (next_byte == ord("\n"))
    )
    punctuation_indices = np.flatnonzero(
        (next_byte == ord(".")) | (next_byte == ord(","))
    )
    is_boundary[punctuation_indices + 2] = _IS_LETTER[prev_byte[punctuation_indices]]
    return is_boundary
