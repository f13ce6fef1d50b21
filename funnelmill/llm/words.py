"""Vectorized word tokenization and n-gram hashing for batches of texts, without a Python object per word."""

from dataclasses import dataclass
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from funnelmill.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    flatten_bytes,
    offsets_to_parent_indices,
    concat_ranges,
)

# Word separator bytes: ASCII whitespace, or every non-alphanumeric ASCII character.
ASCII_WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

ROLLING_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
SPARK_HASH_SEED = 42


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts.

    Word ``i`` is ``vocabulary[ids[i]]`` and starts at byte ``starts[i]``. ``bounds`` holds the per-text word offsets.
    """

    vocabulary: pa.StringArray
    ids: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        return offsets_to_parent_indices(self.bounds)

    @cached_property
    def remaining(self) -> np.ndarray:
        """For each word, the number of words remaining in its text, including itself."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.ids))

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.ids]

    def phrases(self, start_indices: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        return to_list_array(
            self.vocabulary.take(self.ids[concat_ranges(start_indices, lengths)]),
            lengths_to_offsets(lengths),
        )


def split_words(texts: pa.Array, separators: bytes) -> Words:
    data, text_offsets = flatten_bytes(texts)
    raw = data.tobytes()
    is_word_byte = np.frombuffer(
        raw.translate(bytes(code not in separators for code in range(256))), bool
    )
    continues_word = np.zeros(len(raw) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:])
    word_bytes = np.frombuffer(raw.translate(None, separators), np.uint8)
    encoded = to_binary_array(
        word_bytes, lengths_to_offsets(ends - starts + 1)
    ).dictionary_encode()
    return Words(
        encoded.dictionary.view(pa.string()),
        encoded.indices.to_numpy(),
        starts,
        np.searchsorted(starts, text_offsets),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each string to the same 64 bits as Spark's ``xxhash64``."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxh64_intdigest, values, repeat(SPARK_HASH_SEED)), np.uint64, len(values)
    )


def ngram_hashes(words: Words, ngram_size: int) -> np.ndarray:
    """Return the polynomial hash of the n-gram starting at each word. N-grams are truncated at the end of a text."""
    hashes = words.hashes.copy()
    for offset in range(1, ngram_size):
        hashes *= ROLLING_HASH_BASE
        np.add(
            hashes[:-offset],
            words.hashes[offset:],
            out=hashes[:-offset],
            where=words.remaining[:-offset] > offset,
        )
    return hashes
