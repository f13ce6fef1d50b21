"""Duplicate ID detection for wide tables with few duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from funnelmill.operators.skew import HotKeys, skew_join, drop_null_key
from funnelmill.session import written


def find_duplicate_id_rows(df: DataFrame, id_col: str, hot_keys: HotKeys) -> DataFrame:
    """Return the rows whose ID is non-null and occurs more than once.

    Only the ID column is used for counting. As long as the duplicate IDs are small enough to broadcast,
    which Spark determines from their file sizes, the wide rows are filtered without a shuffle.
    """
    df = df.where(col(id_col).isNotNull())
    duplicate_ids_df = written(
        df.groupBy(id_col).count().where(col("count") > 1).select(id_col)
    )
    return skew_join(df, duplicate_ids_df, id_col, drop_null_key(hot_keys), "left_semi")
