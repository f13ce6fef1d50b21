"""A fixed-size Bloom filter for pruning rows that cannot match in a downstream join."""

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, expr

# 8 MiB regardless of key count. The false positive rate is about 1 in 15 at ten million keys.
NUM_CELLS = 1 << 20
# Offsets of the hash segments that select the three bits to set in a cell.
BIT_SHIFTS = (40, 46, 52)


@dataclass(frozen=True)
class BloomFilter:
    """A broadcast Bloom filter with no false negatives. More keys make pruning less effective but never change results."""

    cells: Broadcast

    @classmethod
    def of(cls, df: DataFrame, hash_col: Column) -> "BloomFilter":
        """Build a filter by aggregating 64-bit hashes on the executors. The driver collects at most ``NUM_CELLS`` rows."""
        bitmask_expr = " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
            for shift in BIT_SHIFTS
        )
        populated_cells = (
            df.select(hash_col.alias("hash"))
            .groupBy(col("hash").bitwiseAND(NUM_CELLS - 1).alias("cell"))
            .agg(bit_or(expr(bitmask_expr)).alias("bits"))
            .toArrow()
        )
        cells = np.zeros(NUM_CELLS, np.int64)
        cells[populated_cells["cell"].to_numpy()] = populated_cells["bits"].to_numpy()
        return cls(df.sparkSession.sparkContext.broadcast(cells))

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        hashes = hashes.view(np.int64)
        cells = self.cells.value[hashes & (NUM_CELLS - 1)]
        matches = 1
        for shift in BIT_SHIFTS:
            matches = matches & (cells >> (hashes >> shift & 63))
        return matches.astype(bool)
