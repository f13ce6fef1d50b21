"""Checkpoints that record their row count, so loops and hot key detection need no separate count job."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import broadcast, col, count, count_if, xxhash64

from funnelmill.functions import ColumnOrName
from funnelmill.operators.skew import HotKeys, find_hot_keys, skew_join
from funnelmill.session import materialize

# The hashes of this many keys use about 30 MB on each executor.
MAX_BROADCAST_KEYS = 1_000_000
# Narrow rows use about twice as much memory as hashes.
MOST_BROADCAST_ROWS = MAX_BROADCAST_KEYS // 2


class Checkpoint(NamedTuple):
    """A DataFrame checkpointed to shared storage, its row count, and the number of rows still to be processed."""

    rows: DataFrame
    size: int
    pending: int

    def hot_keys(self, key: ColumnOrName) -> HotKeys:
        return find_hot_keys(self.rows, key, self.size)

    def as_lookup(self, *columns: str) -> DataFrame:
        """Select a few narrow columns as the build side of a hash join, so the probe side is not sorted or buffered.

        If there are too many rows to broadcast, fall back to a shuffle hash join, where each task hashes its partition.
        """
        return self.rows.select(*columns).hint(
            "broadcast" if self.size <= MOST_BROADCAST_ROWS else "shuffle_hash"
        )

    def sieve(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Pre-filter a large DataFrame before any shuffle, keeping rows whose key hash appears in this checkpoint.

        Hash collisions may let false positives through. If there are too many keys to broadcast, return
        ``df`` unchanged and leave all filtering to the subsequent join.
        """
        if self.size > MAX_BROADCAST_KEYS:
            return df
        key_hashes = self.rows.select(xxhash64(*keys).alias("_wanted"))
        return df.join(
            broadcast(key_hashes), xxhash64(*keys) == col("_wanted"), "left_semi"
        )


def checkpoint(df: DataFrame, pending: Column | None = None) -> Checkpoint:
    """Checkpoint a DataFrame and count its rows in one job. Without a ``pending`` condition, all rows are pending."""
    observation = Observation()
    pending_count = count("*") if pending is None else count_if(pending)
    observed_df = df.observe(
        observation, count("*").alias("size"), pending_count.alias("pending")
    )
    return Checkpoint(materialize(observed_df), **observation.get)


def join_by_pointer(
    df: DataFrame,
    max_row_count: int,
    lookup_df: DataFrame,
    join_key: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` many-to-one to ``lookup_df``, handling key skew. ``max_row_count`` is an upper bound on ``df``'s size."""
    return skew_join(
        df, lookup_df, join_key, find_hot_keys(df, join_key, max_row_count), how
    )


def with_group_totals(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Add per-key aggregates to each row. Rows with a null key get null aggregates.

    Uses an aggregation and a join because a window function would shuffle each whole group to a single task.
    """
    checkpointed = checkpoint(df)
    totals = checkpointed.rows.groupBy(key).agg(*aggregates)
    return join_by_pointer(
        checkpointed.rows, checkpointed.size, totals, key, "left"
    ).select(*df.columns, *totals.columns[1:])
