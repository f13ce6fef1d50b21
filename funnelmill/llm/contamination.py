"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, 2003).

In each sliding window of words, the k-gram with the minimum hash is selected as a fingerprint. Selection
depends only on the window, so a window shared by a document and a benchmark item yields the same
fingerprint at the same offset in both. Fingerprints are joined, and each match is extended word by word in
both directions. Every shared window is found, and hash collisions cannot cause false positives.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    inline,
    lit,
    reverse,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from funnelmill.errors import InvalidParameter
from funnelmill.llm.arrays import to_list_array
from funnelmill.llm.bloom import BloomFilter
from funnelmill.llm.chunks import Columns, map_chunks
from funnelmill.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    nest_rows_with_key,
    select_keyed_texts,
    clean_text,
    join_findings,
)
from funnelmill.llm.words import NOT_ALPHANUMERIC, Words, ngram_hashes, split_words
from funnelmill.operators.checkpoints import join_by_pointer
from funnelmill.session import written

# A k-gram, its word offset in the text, and the surrounding words that can share a window with it.
FINGERPRINTS_SCHEMA = """fingerprints array<struct<
    hash: long, window: long, position: long, before: array<string>, gram: array<string>, after: array<string>>>"""


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    gram: int = 8,
    percent: int = 5,
) -> DataFrame:
    """Measure each row's overlap with ``benchmark``, a table of ``item_id`` and ``text``.

    Words are runs of ASCII letters, digits and characters of any other script, with A-Z lowercased. A window is
    ``window`` consecutive words of an item, or the whole item if it is shorter. Fingerprints have ``gram`` words.

    Returns ``doc_id``, ``text_hash``, ``n_words``, ``spans`` (word ranges covered by a matching window, zero-based
    and end-exclusive), ``n_hit`` (matched word count), ``items`` (matching item ids as sorted strings) and
    ``contaminated`` (true if at least one word, and at least ``percent`` percent of all words, match).

    Null or empty texts in either input have no words, and long texts are never truncated. Duplicate items
    count once, and items with a null id match but are not listed. Duplicate documents and those with a
    null id each get an output row. An empty benchmark matches nothing. Other columns are ignored.
    """
    if not 1 <= gram <= window:
        raise InvalidParameter(
            "a fingerprint needs between one word and a whole window"
        )
    items = benchmark.select(col("item_id").cast("string"), clean_text("text"))
    winnowed_items = map_chunks(
        items,
        "text",
        partial(_winnow_items, window, gram),
        f"item_id string, {FINGERPRINTS_SCHEMA}",
    )
    tests = written(
        winnowed_items.select("item_id", inline("fingerprints"))
        .drop("position")
        .distinct()
    )
    # Safe to collect: there are at most `window` distinct lengths.
    lengths = [length for (length,) in tests.select("window").distinct().collect()] or [
        window
    ]

    winnow_chunk = partial(
        _winnow_documents, lengths, gram, BloomFilter.of(tests, col("hash"))
    )
    schema = f"doc_id long, text_hash long, n_words long, {FINGERPRINTS_SCHEMA}"
    winnowed_docs = written(
        map_chunks(select_keyed_texts(documents), "text", winnow_chunk, schema)
    )
    matches = _extend_matches(
        winnowed_docs.select(*DOCUMENT_KEY_COLUMNS, inline("fingerprints")), tests
    )

    n_hit = coalesce("n_hit", lit(0))
    return join_findings(
        winnowed_docs.drop("fingerprints"), _merge_matches_per_document(matches)
    ).select(
        *DOCUMENT_KEY_COLUMNS,
        "n_words",
        coalesce("spans", array()).alias("spans"),
        n_hit.alias("n_hit"),
        coalesce("items", array()).alias("items"),
        ((n_hit > 0) & (100 * n_hit >= percent * col("n_words"))).alias("contaminated"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, preserving all columns."""
    findings = find_contamination(documents, benchmark, **options)
    contaminated = written(
        findings.where("contaminated")
        .select(*DOCUMENT_KEY_COLUMNS, "contaminated")
        .distinct()
    )
    return (
        join_findings(nest_rows_with_key(documents), contaminated)
        .where(col("contaminated").isNull())
        .select("row.*")
    )


def winnow(words: Words, hashes: np.ndarray, window: int, gram: int) -> np.ndarray:
    """Return the indices of the k-grams with the minimum hash in some window, taking the rightmost on ties."""
    grams_per_window = window - gram + 1
    n_windows = max(len(hashes) - grams_per_window + 1, 0)
    min_hashes = hashes[:n_windows].copy()
    offsets = np.zeros(n_windows, np.int32)
    for offset in range(1, grams_per_window):
        candidates = hashes[offset : offset + n_windows]
        np.maximum(offsets, (candidates <= min_hashes) * np.int32(offset), out=offsets)
        np.minimum(min_hashes, candidates, out=min_hashes)
    starts = np.flatnonzero(words.remaining >= window)
    is_selected = np.zeros(len(hashes), bool)
    is_selected[starts + offsets[starts]] = True
    return np.flatnonzero(is_selected)


def _winnow_items(window: int, gram: int, chunk: pa.RecordBatch) -> Columns:
    words = split_words(pc.ascii_lower(chunk["text"]), NOT_ALPHANUMERIC)
    item_window_lengths = words.counts.clip(1, window)
    indices, hashes, windows = _winnow_all(words, np.unique(item_window_lengths), gram)
    mask = windows == item_window_lengths[words.owners[indices]]
    fingerprints = _build_fingerprints(
        words, gram, indices[mask], hashes[mask], windows[mask]
    )
    return {"item_id": chunk["item_id"], "fingerprints": fingerprints}


def _winnow_documents(
    lengths: Sequence[int], gram: int, tests: BloomFilter, chunk: pa.RecordBatch
) -> Columns:
    words = split_words(pc.ascii_lower(chunk["text"]), NOT_ALPHANUMERIC)
    indices, hashes, windows = _winnow_all(words, lengths, gram)
    mask = tests.may_hold(hashes)
    fingerprints = _build_fingerprints(
        words, gram, indices[mask], hashes[mask], windows[mask]
    )
    return {name: chunk[name] for name in DOCUMENT_KEY_COLUMNS} | {
        "n_words": words.counts,
        "fingerprints": fingerprints,
    }


def _winnow_all(words: Words, lengths: Sequence[int], gram: int) -> np.ndarray:
    """Winnow at each window length and return a 3 x N array of fingerprint indices, hashes and window lengths."""
    results = []
    for window in lengths:
        hashes = ngram_hashes(words, min(gram, window))
        indices = winnow(words, hashes, window, min(gram, window))
        results.append(
            [indices, hashes[indices].view(np.int64), np.full(len(indices), window)]
        )
    return np.hstack(results)


def _build_fingerprints(
    words: Words,
    gram: int,
    indices: np.ndarray,
    hashes: np.ndarray,
    windows: np.ndarray,
) -> pa.Array:
    order = np.argsort(indices, kind="stable")
    indices = indices[order]
    hashes = hashes[order]
    windows = windows[order]
    positions = indices - words.bounds[words.owners[indices]]
    gram_sizes = np.minimum(gram, windows)
    n_before = np.minimum(windows - gram_sizes, positions)
    n_after = np.minimum(windows, words.remaining[indices]) - gram_sizes
    fields = {
        "hash": hashes,
        "window": windows,
        "position": positions,
        "before": words.phrases(indices - n_before, n_before),
        "gram": words.phrases(indices, gram_sizes),
        "after": words.phrases(indices + gram_sizes, n_after),
    }
    return to_list_array(
        pa.record_batch(fields).to_struct_array(),
        np.searchsorted(indices, words.bounds),
    )


def _extend_matches(fingerprints: DataFrame, tests: DataFrame) -> DataFrame:
    """Return the document spans ``[start, end)`` that match a benchmark item for at least one full window."""
    item_fingerprints = tests.select(
        "hash", "item_id", struct("window", "before", "gram", "after").alias("item")
    )
    left_length = _common_prefix_length(reverse("before"), reverse("item.before"))
    right_length = size("gram") + _common_prefix_length(col("after"), col("item.after"))
    return (
        join_by_pointer(fingerprints, fingerprints.count(), item_fingerprints, "hash")
        .where(
            (col("window") == col("item.window")) & (col("gram") == col("item.gram"))
        )
        .withColumns(
            {
                "start": col("position") - left_length,
                "end": col("position") + right_length,
            }
        )
        .where(col("end") - col("start") >= col("window"))
        .select(*DOCUMENT_KEY_COLUMNS, "item_id", "start", "end")
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    is_equal = zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return array_position(array_append(is_equal, False), False) - 1


def _merge_matches_per_document(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches within each document."""
    doc_window = Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy("start")
    max_previous_end = F.max("end").over(
        doc_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        matches.withColumn(
            "opens",
            when(col("start") > coalesce(max_previous_end, lit(-1)), col("start")),
        )
        .withColumn("start", F.max("opens").over(doc_window))
        .groupBy(*DOCUMENT_KEY_COLUMNS, "start")
        .agg(F.max("end").alias("end"), collect_set("item_id").alias("items"))
    )
    return spans.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans"),
        F.sum(col("end") - col("start")).alias("n_hit"),
        sort_array(array_distinct(flatten(collect_list("items")))).alias("items"),
    )
