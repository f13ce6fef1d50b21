"""Simple-8b word-aligned encoding (Anh and Moffat, 2010) of unsigned 32-bit ids, with escapes and blocks.

The top four bits of a 64-bit word are a selector, which divides the other 60 bits into equal-width slots,
least significant first. A slot stores its id plus one. Zero is the escape code: the id is read from a separate
list, so that a rare large id does not widen neighbouring slots. Words never cross a block boundary, and
each block's word and escape offsets are stored, so blocks can be decoded independently.
"""

from typing import NamedTuple

import numpy as np

# The number of slots for each selector, and their width in bits.
SLOTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // SLOTS
SELECTOR_SHIFT = 60
BLOCK_IDS = 256
# Ids at or above this value are escaped, so that at least four always fit in a word.
FIRST_ESCAPED_ID = (1 << 15) - 1


class PackedIds(NamedTuple):
    """Little-endian buffers for ``n_ids`` encoded ids. Offsets have one entry per block plus a final end offset."""

    n_ids: int
    words: bytes
    escapes: bytes
    word_offsets: bytes
    escape_offsets: bytes


def pack(ids: np.ndarray, first_escaped_id: int = FIRST_ESCAPED_ID) -> PackedIds:
    is_escaped = ids >= first_escaped_id
    values = (ids.astype(np.uint64) + 1) * ~is_escaped
    block_offsets = np.append(np.arange(0, len(ids), BLOCK_IDS), len(ids))
    best_selectors = _densest_selectors(values)
    starts = _word_starts(best_selectors, block_offsets)

    selectors = best_selectors[starts]
    words = selectors.astype(np.uint64) << SELECTOR_SHIFT
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices, (slots, shifts) = np.flatnonzero(
            selectors == selector
        ), _selector_layout(selector)
        words[word_indices] |= np.bitwise_or.reduce(
            values[starts[word_indices] + slots] << shifts
        )
    return PackedIds(
        len(ids),
        words.astype("<u8").tobytes(),
        ids[is_escaped].astype("<u4").tobytes(),
        np.searchsorted(starts, block_offsets).astype("<u4").tobytes(),
        np.searchsorted(np.flatnonzero(is_escaped), block_offsets)
        .astype("<u4")
        .tobytes(),
    )


def unpack(packed: PackedIds, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Return the ids at positions ``[start, stop)``. Only overlapping blocks are decoded, vectorized per selector."""
    stop = packed.n_ids if stop is None else stop
    block_range = [start // BLOCK_IDS, -(-stop // BLOCK_IDS)]
    words = np.frombuffer(packed.words, "<u8")[
        slice(*np.frombuffer(packed.word_offsets, "<u4")[block_range])
    ]
    escapes = np.frombuffer(packed.escapes, "<u4")[
        slice(*np.frombuffer(packed.escape_offsets, "<u4")[block_range])
    ]

    selectors = (words >> SELECTOR_SHIFT).astype(np.uint8)
    counts = SLOTS[selectors]
    starts = np.cumsum(counts) - counts
    ids = np.empty(counts.sum(), np.int64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices, (slots, shifts) = np.flatnonzero(
            selectors == selector
        ), _selector_layout(selector)
        ids[starts[word_indices] + slots] = (words[word_indices] >> shifts).view(
            np.int64
        ) & ((1 << WIDTHS[selector]) - 1)
    ids -= 1
    ids[ids < 0] = escapes
    return ids[start % BLOCK_IDS :][: stop - start].astype("<u4")


def _selector_layout(selector: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a selector's slot indices and their bit offsets as column vectors."""
    slots = np.arange(SLOTS[selector])[:, None]
    return slots, (slots * WIDTHS[selector]).astype(np.uint64)


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return, for each start position, the selector that packs the most values without crossing a block boundary."""
    sentinel_width = np.iinfo(np.uint8).max
    bits = np.pad(
        np.frexp(values)[1].astype(np.uint8),
        (0, -len(values) % BLOCK_IDS),
        constant_values=sentinel_width,
    )
    max_bits = bits.reshape(-1, BLOCK_IDS)
    window_size = 1
    selectors = np.full(max_bits.shape, len(SLOTS) - 1, np.uint8)
    # Each selector has at most twice the slots of the next, so two overlapping windows give its sliding maximum.
    for slots, width in zip(SLOTS[-2::-1].tolist(), WIDTHS[-2::-1].tolist()):
        max_bits = np.maximum(
            max_bits[:, : window_size - slots], max_bits[:, slots - window_size :]
        )
        window_size = slots
        selectors[:, : max_bits.shape[1]] -= max_bits <= width
    return selectors.ravel()[: len(values)]


def _word_starts(selectors: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Return each word's start position, packing greedily from the left, one word per block in each iteration."""
    is_start = np.zeros(len(selectors), bool)
    positions = block_offsets[:-1]
    ends = block_offsets[1:]
    while len(positions):
        is_start[positions] = True
        positions = positions + SLOTS[selectors[positions]]
        in_bounds = positions < ends
        positions = positions[in_bounds]
        ends = ends[in_bounds]
    return np.flatnonzero(is_start)
