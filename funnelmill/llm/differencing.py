"""Multiway number partitioning by the largest differencing method (Karmarkar and Karp, 1982)."""

import heapq
from bisect import insort
from collections.abc import Sequence
from operator import itemgetter

# A subset's total size and the indices of its members in the input list.
Subset = tuple[int, list[int]]


def partition_balanced(sizes: Sequence[int], n_subsets: int) -> list[Subset]:
    """Partition sizes into at most ``n_subsets`` subsets with nearly equal sums, sorted by ascending sum.

    Each size starts as its own partial partition, whose other subsets are empty. The two partitions with the
    greatest difference between their largest and smallest subset sums are repeatedly merged until one remains.
    """
    heap = [(-size, index, [(size, [index])]) for index, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, index, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(heap)
        merged = _merge_partitions(*sorted((first, second), key=len), n_subsets)
        min_sum = merged[0][0] if len(merged) == n_subsets else 0
        heapq.heappush(heap, (min_sum - merged[-1][0], index, merged))
    return heap[0][2] if heap else []


def pack_windows(
    sizes: Sequence[int], capacity: int, most_windows: int
) -> list[list[int]] | None:
    """Return the indices of the sizes packed into each window, or None if packing fails within ``most_windows``.

    Starts with the minimum number of windows that could hold the total. Whenever a window exceeds its
    capacity, retries with enough extra windows to hold the total overflow.
    """
    n_windows = -(-sum(sizes) // capacity)
    while True:
        subsets = partition_balanced(sizes, n_windows)
        overflow = sum(max(total - capacity, 0) for total, _ in subsets)
        if not overflow:
            return [indices for _, indices in subsets]
        if n_windows >= most_windows:
            return None
        n_windows = min(n_windows - (-overflow // capacity), most_windows)


def _merge_partitions(
    shorter: list[Subset], longer: list[Subset], n_subsets: int
) -> list[Subset]:
    """Merge two partitions, pairing the largest sums of one with the smallest of the other to balance them.

    Empty subsets are implicit, so only the smallest subsets of each list are paired. Modifies ``longer`` in place.
    """
    n_pairs = max(len(shorter) + len(longer) - n_subsets, 0)
    merged = [
        (a + b, a_indices + b_indices)
        for (a, a_indices), (b, b_indices) in zip(longer, reversed(shorter[:n_pairs]))
    ]
    del longer[:n_pairs]
    for subset in merged + shorter[n_pairs:]:
        insort(longer, subset, key=itemgetter(0))
    return longer
