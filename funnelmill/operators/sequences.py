"""Per-key lag and lead operations that avoid sorting all of a hot key's rows in a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    lag,
    lead,
    lit,
    rank,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from funnelmill.operators.combine import union_by_name
from funnelmill.operators.skew import HotKeys, split_by_hot_keys, drop_null_key
from funnelmill.session import shuffle_partitions

# Slots are hash-partitioned, so an even distribution needs several slots per partition.
SLOTS_PER_PARTITION = 4

Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Timelines:
    """Per-key row sequences sorted by ``order``. Keys must be non-null.

    Regular keys are shuffled and sorted once, however many transformations follow. Hot keys are
    range-partitioned into slots of roughly equal size, even if all their rows share one timestamp.
    """

    key: str
    order: Sequence[str]
    ordinary: DataFrame
    crowded: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, key: str, order_cols: Sequence[str], hot_keys: HotKeys
    ) -> Timelines:
        """Build deduplicated timelines. Rows with the same key and order values must be exact duplicates."""
        hot_keys = drop_null_key(hot_keys)
        regular_df, skewed_df = (
            split_by_hot_keys(df, key, hot_keys) if hot_keys else (df, None)
        )
        timelines = cls(key, order_cols, regular_df, skewed_df)
        is_first_occurrence = rank().over(timelines._in_order) == row_number().over(
            timelines._in_order
        )
        return timelines._then(
            lambda subset_df: _filter_by_window(subset_df, is_first_occurrence),
            timelines._distinct_in_slots,
        )

    @property
    def rows(self) -> DataFrame:
        return (
            self.ordinary
            if self.crowded is None
            else union_by_name(self.ordinary, self.crowded.drop("_slot"))
        )

    def where(self, condition: Column) -> Timelines:
        return self._then(
            lambda df: df.where(condition), lambda df: df.where(condition)
        )

    def with_previous(self, output_col: str, *columns: str) -> Timelines:
        """Add ``output_col``, a struct of ``columns`` from the key's previous row, or null for its first row."""
        return self._then(
            lambda df: df.withColumn(
                output_col, lag(struct(*columns)).over(self._in_order)
            ),
            lambda df: with_neighbour(
                df, self.key, "_slot", self.order, columns, output_col, steps_back=1
            ),
        )

    def until_first(self, condition: Column) -> Timelines:
        """Truncate each timeline after the first row that matches ``condition``."""
        preceding_window = self._in_order.rowsBetween(Window.unboundedPreceding, -1)
        sort_key = struct(*self.order)

        def truncate_by_join(df: DataFrame) -> DataFrame:
            # Safe to broadcast: one row per hot key, and the partition count bounds the number of hot keys.
            cutoffs_df = broadcast(
                df.where(condition).groupBy(self.key).agg(F.min(sort_key).alias("_end"))
            )
            return (
                df.join(cutoffs_df, self.key, "left")
                .where(sort_key <= coalesce("_end", sort_key))
                .drop("_end")
            )

        return self._then(
            lambda df: _filter_by_window(
                df, count_if(condition).over(preceding_window) == 0
            ),
            truncate_by_join,
        )

    @property
    def _in_order(self) -> WindowSpec:
        return Window.partitionBy(self.key).orderBy(*self.order)

    def _distinct_in_slots(self, df: DataFrame) -> DataFrame:
        num_slots = SLOTS_PER_PARTITION * shuffle_partitions(df.sparkSession)
        partitioned_df = df.distinct().repartitionByRange(
            num_slots, self.key, *self.order
        )
        return partitioned_df.withColumn("_slot", spark_partition_id())

    def _then(self, transform_regular: Step, transform_skewed: Step) -> Timelines:
        skewed_df = None if self.crowded is None else transform_skewed(self.crowded)
        return replace(
            self, ordinary=transform_regular(self.ordinary), crowded=skewed_df
        )


def with_neighbour(
    df: DataFrame,
    key: str,
    slot_col: str,
    order_cols: Sequence[str],
    columns: Sequence[str],
    output_col: str,
    steps_back: int,
) -> DataFrame:
    """Add ``output_col``, a struct of ``columns`` from the key's previous (1) or next (-1) row, if any.

    ``order_cols`` must be unique within a key, and ``slot_col`` must split the key's rows into contiguous
    ranges. Neighbours are resolved within each slot first, then across slots using only their first and
    last rows. A window partition therefore holds either one slot of a key or two rows per slot.
    """
    values = struct(*columns)
    slot_window = Window.partitionBy(key, slot_col).orderBy(*order_cols)
    is_interior = lag(lit(True), 1, False).over(slot_window) & lead(
        lit(True), 1, False
    ).over(slot_window)
    boundary_window = Window.partitionBy(key, "_is_inner", "_inner_slot").orderBy(
        *order_cols
    )
    return (
        df.withColumns(
            {
                output_col: lag(values, steps_back).over(slot_window),
                "_is_inner": is_interior,
            }
        )
        .withColumn("_inner_slot", when(col("_is_inner"), col(slot_col)))
        .withColumn(
            output_col,
            coalesce(output_col, lag(values, steps_back).over(boundary_window)),
        )
        .drop("_is_inner", "_inner_slot")
    )


def _filter_by_window(df: DataFrame, condition: Column) -> DataFrame:
    return df.withColumn("_kept", condition).where("_kept").drop("_kept")
