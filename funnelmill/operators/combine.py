"""Union, aggregate and filter by key. Aggregations use partial aggregation to tolerate hot keys."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnull,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
)

from funnelmill.session import shuffle_partitions


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_by(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Union the DataFrames and sum each non-key column by key, defaulting to 0 where a key has no value.

    This combines measures from several tables in a single shuffle, whereas full outer joins
    would need one per table.
    """
    unioned_df = union_by_name(*dfs)
    sum_exprs = [
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in unioned_df.columns
        if name not in keys
    ]
    return unioned_df.groupBy(*keys).agg(*sum_exprs)


def latest_by(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to ``order_cols``, with nulls sorting lowest."""
    values = struct(*[name for name in df.columns if name not in keys])
    return (
        df.groupBy(*keys)
        .agg(max_by(values, struct(*order_cols)).alias("_latest"))
        .select(*keys, "_latest.*")
    )


def anti_join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left_df`` whose key is not in ``right_df``, using null-safe equality."""
    return _filter_by_keys(left_df, right_df, keys, "left_anti")


def semi_join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left_df`` whose key is in ``right_df``, using null-safe equality."""
    return _filter_by_keys(left_df, right_df, keys, "left_semi")


def _filter_by_keys(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe semi or anti join.

    Any fraction of a table may have an all-null key. To avoid skew, those rows are salted across
    all tasks, and the null-key rows of ``right_df`` are replicated to every salt bucket.
    """
    num_buckets = shuffle_partitions(left_df.sparkSession)
    is_null_key = reduce(and_, map(isnull, keys))
    salted_df = left_df.withColumn(
        "_piece",
        when(is_null_key, pmod(F.hash(*left_df.columns), num_buckets)).otherwise(0),
    )
    replicated_df = right_df.withColumn(
        "_piece",
        explode(sequence(lit(0), when(is_null_key, num_buckets - 1).otherwise(0))),
    )
    right_keys_df = replicated_df.select(
        *[col(key).alias(f"_taken_{key}") for key in (*keys, "_piece")]
    )
    join_conditions = [
        col(key).eqNullSafe(col(f"_taken_{key}")) for key in (*keys, "_piece")
    ]
    return salted_df.join(right_keys_df, join_conditions, how).drop("_piece")
