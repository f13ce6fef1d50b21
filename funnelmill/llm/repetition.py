"""Quality filters based on repetition coverage: the fraction of a text inside duplicate n-grams and lines.

Each text is evaluated independently within its input partition, so no shuffle is needed.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from funnelmill.errors import InvalidParameter
from funnelmill.llm.arrays import lengths_to_offsets, flatten_bytes
from funnelmill.llm.chunks import Columns, map_chunks
from funnelmill.llm.corpus import select_texts, clean_text
from funnelmill.llm.words import ASCII_WHITESPACE, ROLLING_HASH_BASE, Words, split_words

SYMBOLS = b"#*$%&|<>"
BASE_NGRAM = 3
# Maximum fraction of word characters covered by duplicate n-grams, by n-gram length. These are twice the thresholds
# of Rae et al. (2021), because the first occurrence of an n-gram counts here as well as its repeats.
MAX_NGRAM_COVERAGE = {5: 0.30, 6: 0.28, 7: 0.26, 8: 0.24, 9: 0.22, 10: 0.20}


@dataclass(frozen=True)
class RepetitionLimits:
    """Thresholds for the two base rules, and the maximum coverage by duplicate lines and n-grams of each length."""

    min_words: int = 50
    repeat_words_percent: int = 50
    line_coverage: float = 0.20
    ngram_coverage: Mapping[int, float] = field(default_factory=MAX_NGRAM_COVERAGE.copy)

    def __post_init__(self):
        if any(n < 1 for n in self.ngram_coverage):
            raise InvalidParameter("an n-gram has at least one word")


def measure_repetition(
    documents: DataFrame, limits: RepetitionLimits = RepetitionLimits()
) -> DataFrame:
    """Compute repetition metrics and filter flags per row. Words are split on ASCII whitespace and compared exactly.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, word characters and characters in ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line; ``line_coverage`` is their fraction of
      the characters in all non-blank lines.
    - ``n_repeat_words``: words inside any 3-gram that occurs at least twice in the text.
    - ``coverage_<n>``: the fraction of word characters inside any n-gram that occurs at least twice.
    - ``base_failed``: too few words, or too many repeated words. ``kept``: the base rules pass and no coverage
      exceeds its limit. Limits are inclusive.

    Null or empty texts get all-zero metrics and fail the minimum word count. Long texts are never truncated.
    Duplicate rows and rows with a null id each produce an output row. Other columns are ignored.
    """
    long_cols = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words".split()
    coverage_cols = ["line_coverage", *[f"coverage_{n}" for n in limits.ngram_coverage]]
    column_defs = [f"{name} long" for name in long_cols] + [
        "base_failed boolean",
        "kept boolean",
    ]
    schema = ", ".join(column_defs + [f"{name} double" for name in coverage_cols])
    return map_chunks(
        select_texts(documents), "text", partial(_measure_chunk, limits), schema
    )


def drop_repetitive(
    documents: DataFrame, limits: RepetitionLimits = RepetitionLimits()
) -> DataFrame:
    """Return the rows that ``measure_repetition`` flags as ``kept``, preserving all input columns."""
    rows = documents.select(struct("*").alias("row"), clean_text("text"))
    return map_chunks(
        rows, "text", partial(_kept, limits), rows.select("row").schema.toDDL()
    ).select("row.*")


def _measure_chunk(limits: RepetitionLimits, chunk: pa.RecordBatch) -> Columns:
    return {"doc_id": chunk["doc_id"], **_evaluate_repetition(chunk["text"], limits)}


def _kept(limits: RepetitionLimits, chunk: pa.RecordBatch) -> Columns:
    return {
        "row": chunk["row"].filter(_evaluate_repetition(chunk["text"], limits)["kept"])
    }


def _evaluate_repetition(
    texts: pa.Array, limits: RepetitionLimits
) -> dict[str, np.ndarray]:
    words = split_words(texts, ASCII_WHITESPACE)
    char_offsets = lengths_to_offsets(
        pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
    )
    word_chars = np.diff(char_offsets[words.bounds])
    metrics = {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": _count_symbols(texts),
    }
    metrics["n_dup_lines"], metrics["line_coverage"] = _measure_duplicate_lines(texts)
    within_limits = metrics["line_coverage"] <= limits.line_coverage

    for n, starts in _find_duplicate_ngrams(
        words, max([BASE_NGRAM, *limits.ngram_coverage])
    ):
        # Clip each n-gram at the start of the next to avoid double-counting overlaps.
        ends = np.minimum(starts + n, np.append(starts[1:], len(words.ids)))
        sum_per_text = partial(np.bincount, words.owners[starts], minlength=len(texts))
        if n == BASE_NGRAM:
            metrics["n_repeat_words"] = sum_per_text(ends - starts).astype(np.int64)
        if n in limits.ngram_coverage:
            coverage = sum_per_text(
                char_offsets[ends] - char_offsets[starts]
            ) / np.maximum(word_chars, 1)
            metrics[f"coverage_{n}"] = coverage
            within_limits &= coverage <= limits.ngram_coverage[n]

    too_repetitive = (
        100 * metrics["n_repeat_words"] > limits.repeat_words_percent * words.counts
    )
    base_failed = (words.counts < limits.min_words) | too_repetitive
    return metrics | {"base_failed": base_failed, "kept": within_limits & ~base_failed}


def _find_duplicate_ngrams(
    words: Words, max_n: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each length n with the start positions of the n-grams that occur more than once in their text.

    The rolling hash is seeded with the text index and extended by one word per iteration. Only a
    duplicate n-gram can be the prefix of a longer duplicate, so unique n-grams are pruned at each step.
    """
    starts = np.arange(len(words.ids))
    rolling_hashes = words.owners.astype(np.uint64)
    for n in range(1, max_n + 1):
        in_bounds = words.remaining[starts] >= n
        starts = starts[in_bounds]
        rolling_hashes = (
            rolling_hashes[in_bounds] * ROLLING_HASH_BASE + words.hashes[starts + n - 1]
        )
        _, ngram_ids, counts = np.unique(
            rolling_hashes, return_inverse=True, return_counts=True
        )
        is_duplicate = counts[ngram_ids] > 1
        starts = starts[is_duplicate]
        rolling_hashes = rolling_hashes[is_duplicate]
        yield n, starts


def _measure_duplicate_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the count and character fraction of non-blank lines that duplicate an earlier line."""
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    text_indices = pc.list_parent_indices(lines_by_text).to_numpy()
    has_word = (
        pc.binary_length(pc.ascii_ltrim(lines, ASCII_WHITESPACE.decode())).to_numpy()
        > 0
    )
    chars = pc.utf8_length(lines).to_numpy() * has_word
    _, first_indices = np.unique(
        text_indices * len(lines) + lines.dictionary_encode().indices.to_numpy(),
        return_index=True,
    )
    is_duplicate = has_word.copy()
    is_duplicate[first_indices] = False
    sum_per_text = partial(np.bincount, text_indices, minlength=len(texts))
    return sum_per_text(is_duplicate).astype(np.int64), sum_per_text(
        chars * is_duplicate
    ) / np.maximum(sum_per_text(chars), 1)


def _count_symbols(texts: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(texts)
    is_symbol = np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
    return np.diff(np.searchsorted(np.flatnonzero(is_symbol), offsets))
