"""Data skew handling for hot keys, such as a catch-all lead, that hold a large share of the rows."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from funnelmill.functions import ColumnOrName, as_column
from funnelmill.session import shuffle_partitions

# The hot key threshold and the maximum salt bucket size, as fractions of an average shuffle partition.
# Salt buckets are hash-partitioned, so they must be small to distribute evenly.
HOT_KEY_THRESHOLD = 1 / 4
SALT_BUCKET_FRACTION = 1 / 16
# Large enough for a key at the threshold to be sampled about 100 times.
SAMPLE_ROWS_PER_PARTITION = 400

# Maps each key value that would overload a task, including None, to its number of salt buckets.
HotKeys = Mapping[object, int]


def find_hot_keys(df: DataFrame, key: ColumnOrName, row_count: int) -> HotKeys:
    """Estimate the hot keys from a sample whose size is capped regardless of the row count.

    The estimate only affects how work is distributed, never the results. At most about
    ``num_partitions / HOT_KEY_THRESHOLD`` values can be hot, and only those are collected to the driver.
    """
    if not row_count:
        return {}
    num_partitions = shuffle_partitions(df.sparkSession)
    sample_size = min(row_count, num_partitions * SAMPLE_ROWS_PER_PARTITION)
    key_sizes_df = (
        df.sample(sample_size / row_count, seed=0)
        .groupBy(as_column(key).alias("value"))
        .agg((count("*") * num_partitions / sample_size).alias("size"))
        .where(col("size") > HOT_KEY_THRESHOLD)
    )
    return {
        value: 2 ** math.ceil(math.log2(size / SALT_BUCKET_FRACTION))
        for value, size in key_sizes_df.collect()
    }


def drop_null_key(hot_keys: HotKeys) -> HotKeys:
    """Return the hot keys without the null key."""
    return {
        value: num_buckets
        for value, num_buckets in hot_keys.items()
        if value is not None
    }


def split_by_hot_keys(
    df: DataFrame, key: ColumnOrName, hot_keys: HotKeys
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into regular-key rows and hot-key rows, so that hot keys can use a different strategy."""
    key_col = as_column(key)
    is_hot = coalesce(key_col.isin(list(drop_null_key(hot_keys))), lit(False))
    if None in hot_keys:
        is_hot |= key_col.isNull()
    return df.where(~is_hot), df.where(is_hot)


def repartition_unless_skewed(df: DataFrame, key: str, hot_keys: HotKeys) -> DataFrame:
    """Repartition by key so that downstream aggregations, windows and joins share one shuffle.

    If any key is hot, skip the repartition so that partial aggregation reduces it before any shuffle.
    """
    return df if hot_keys else df.repartition(key)


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    hot_keys: HotKeys,
    how: str = "left",
) -> DataFrame:
    """Perform ``df.join(lookup_df, on, how)`` with salting, for a ``lookup_df`` with few rows per key.

    Rows whose first join key is in ``hot_keys`` are spread across salt buckets, and the matching lookup
    rows are replicated to each bucket. All other keys join as usual. For a right join, every hot
    key must occur in ``df``.
    """
    if how not in ("inner", "left", "right", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be salted")
    join_keys = [on] if isinstance(on, str) else list(on)
    if not hot_keys:
        return df.join(lookup_df, join_keys, how)

    key_col = col(join_keys[0])
    num_replicas = _pieces(key_col, drop_null_key(hot_keys))
    num_buckets = when(key_col.isNull(), hot_keys.get(None, 1)).otherwise(num_replicas)
    # Hashing in the partition ID spreads exact duplicates too. Unlike a random salt, both hash inputs
    # stay the same when a lost task is retried.
    salt = when(
        num_buckets > 1, pmod(F.hash(col("_task"), *df.columns), num_buckets)
    ).otherwise(0)
    salted_df = df.withColumn("_task", spark_partition_id()).withColumn("_piece", salt)
    replicated_df = lookup_df.withColumn(
        "_piece", explode(sequence(lit(0), num_replicas - 1))
    )
    joined_df = salted_df.join(replicated_df, [*join_keys, "_piece"], how)
    if how == "right":
        joined_df = joined_df.where(col("_task").isNotNull() | (num_replicas == 1))
    return joined_df.drop("_piece", "_task")


def _pieces(key_col: Column, hot_keys: HotKeys) -> Column:
    """Return the number of salt buckets for each row's key, or 1 if the key is not hot.

    Bucket counts are powers of two, so each row needs only a few set lookups even with thousands of hot keys.
    """
    values_by_bucket_count = defaultdict(list)
    for value, num_buckets in hot_keys.items():
        values_by_bucket_count[num_buckets].append(value)
    return coalesce(
        *[
            when(key_col.isin(values), num_buckets)
            for num_buckets, values in values_by_bucket_count.items()
        ],
        lit(1),
    )
