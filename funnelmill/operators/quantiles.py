"""Exact percentiles for groups of any size."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    inline,
    lit,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from funnelmill.operators.checkpoints import Checkpoint
from funnelmill.operators.combine import union_by_name
from funnelmill.operators.skew import split_by_hot_keys

# Each bin spans 2**28 integers, about four and a half minutes for values in microseconds.
BIN_BITS = 28

PositionFn = Callable[[Column], Column]


def nearest_rank(percentile: int) -> PositionFn:
    """Return a function that maps a group size n to the position ``ceil(percentile / 100 * n)``."""
    return lambda size: call_function("div", size * percentile + 99, lit(100))


def upper_median(size: Column) -> Column:
    """Return the median position, using the higher of the two middle positions for an even size."""
    return call_function("div", size, lit(2)) + 1


def select_order_statistics(
    source: Checkpoint,
    keys: Sequence[str],
    value_col: str,
    positions: Mapping[str, PositionFn],
) -> DataFrame:
    """Return each group's values at the given 1-based positions in ascending order.

    ``positions`` maps each output column to a function of the group size. Keys must be non-null and
    ``value_col`` must be an integer column; rows with a null value are ignored.
    """
    group_hash = xxhash64(*keys)
    hot_keys = source.hot_keys(group_hash)
    regular_df, skewed_df = split_by_hot_keys(
        source.rows.where(col(value_col).isNotNull()).select(*keys, value_col),
        group_hash,
        hot_keys,
    )
    regular_stats_df = _select_by_sorting(regular_df, keys, value_col, positions)
    return (
        union_by_name(
            regular_stats_df,
            _select_by_histogram(skewed_df, keys, value_col, positions),
        )
        if hot_keys
        else regular_stats_df
    )


def _select_by_sorting(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    positions: Mapping[str, PositionFn],
) -> DataFrame:
    ordered_window = Window.partitionBy(*keys).orderBy(value_col)
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = df.withColumns(
        {
            "_rank": row_number().over(ordered_window),
            "_size": F.count("*").over(group_window),
        }
    )
    rank_conditions = {
        name: col("_rank") == position_fn(col("_size"))
        for name, position_fn in positions.items()
    }
    return _min_where(ranked_df, keys, value_col, rank_conditions)


def _select_by_histogram(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    positions: Mapping[str, PositionFn],
) -> DataFrame:
    """Locate each position's bin with a histogram, then sort only the distinct values in those bins.

    Both the bins per group and the distinct values per bin are bounded by the value range rather
    than the row count.
    """
    binned_df = df.withColumn("_bin", shiftright(value_col, BIN_BITS))
    count = col("count")
    rank = col("_rank")
    group_window = Window.partitionBy(*keys)
    target_ranks = [
        struct(
            lit(name).alias("_name"),
            (position_fn(col("_size")) - col("_below")).alias("_rank"),
        )
        for name, position_fn in positions.items()
    ]
    target_bins_df = (
        binned_df.groupBy(*keys, "_bin")
        .count()
        .withColumns(
            {
                "_size": F.sum(count).over(group_window),
                "_below": F.sum(count).over(group_window.orderBy("_bin")) - count,
            }
        )
        .select(*keys, "_bin", count, inline(array(*target_ranks)))
        .where(rank.between(1, count))
        .drop("count")
    )
    # Safe to broadcast: one bin per position and hot group, and the partition count bounds the hot groups.
    candidates_df = (
        binned_df.join(broadcast(target_bins_df), [*keys, "_bin"])
        .groupBy(*keys, "_name", "_rank", value_col)
        .count()
        .withColumn(
            "_reached",
            F.sum(count).over(Window.partitionBy(*keys, "_name").orderBy(value_col)),
        )
        .where(col("_reached") >= rank)
    )
    return _min_where(
        candidates_df,
        keys,
        value_col,
        {name: col("_name") == name for name in positions},
    )


def _min_where(
    df: DataFrame, keys: Sequence[str], value_col: str, conditions: Mapping[str, Column]
) -> DataFrame:
    min_exprs = [
        F.min(when(condition, col(value_col))).alias(name)
        for name, condition in conditions.items()
    ]
    return df.groupBy(*keys).agg(*min_exprs)
