"""Shingle sets and their min-max hash signatures (Ji, Li, Yan, Tian and Zhang, 2013)."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from funnelmill.errors import InvalidParameter
from funnelmill.llm.arrays import lengths_to_offsets, split_by_size
from funnelmill.llm.words import (
    ASCII_WHITESPACE,
    ROLLING_HASH_BASE,
    ngram_hashes,
    split_words,
)

# So many shingles stay in the processor's cache while all permutations pass over them.
SHINGLE_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are alike if the Jaccard similarity of their sets of shingles is ``percent`` or more.

    Texts of similarity s share no band with a chance of ``(1 - s ** band_values) ** bands``. By default
    that is 3 in a million at 0.8, and 7 in a billion at 0.85. A lower percentage needs more bands.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_values: int = 5
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.band_values) < 1
            or self.bands % 2
            or not 0 < self.percent <= 100
        ):
            raise InvalidParameter(
                "sizes must be positive, the bands even in number, and the percentage at most 100"
            )

    def is_reached(self, common, size, other_size):
        """Whether two sets with so many shingles in common are alike; for numbers, arrays and columns."""
        return (100 + self.percent) * common >= self.percent * (size + other_size)


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes. Fewer words than a shingle has make one shingle."""
    words = split_words(pc.ascii_lower(texts), ASCII_WHITESPACE)
    hashes = ngram_hashes(words, shingle_words)
    sets = []
    for first, end in pairwise(words.bounds.tolist()):
        shingles = np.sort(
            hashes[first : min(max(end - shingle_words, first) + 1, end)]
        )
        sets.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
    return sets


def min_max_signatures(
    sets: list[np.ndarray], permutations: int, seed: int
) -> np.ndarray:
    """A row for each set, none of them empty: its minimum under each permutation, then its maximum under each.

    Either agrees between two sets as often as their similarity says, so one evaluation gives two values.
    """
    factors, offsets = np.random.default_rng(seed).integers(
        1 << 32, size=(2, permutations), dtype=np.uint32
    )
    signatures = np.empty((2, permutations, len(sets)), np.uint32)
    sizes = np.array(list(map(len, sets)), np.int64)
    for first, last in split_by_size(sizes, SHINGLE_BATCH_SIZE):
        shingles = (np.concatenate(sets[first:last]) >> 32).astype(np.uint32)
        starts = lengths_to_offsets(sizes[first:last])[:-1]
        permuted = np.empty_like(shingles)
        for permutation, (factor, offset) in enumerate(zip(factors | 1, offsets)):
            np.multiply(shingles, factor, out=permuted)
            permuted += offset
            signatures[0, permutation, first:last] = np.minimum.reduceat(
                permuted, starts
            )
            signatures[1, permutation, first:last] = np.maximum.reduceat(
                permuted, starts
            )
    return signatures.reshape(2 * permutations, len(sets)).T


def band_buckets(sets: list[np.ndarray], similarity: SimilarityConfig) -> np.ndarray:
    """The bucket of each set in each band. A band holds only minima or only maxima, so its values are independent."""
    signatures = min_max_signatures(
        sets, similarity.bands * similarity.band_values // 2, similarity.seed
    )
    bands = signatures.reshape(len(sets), similarity.bands, similarity.band_values)
    buckets = np.tile(np.arange(similarity.bands, dtype=np.uint64), (len(sets), 1))
    for value in range(similarity.band_values):
        buckets = buckets * ROLLING_HASH_BASE + bands[:, :, value]
    return buckets.view(np.int64)
