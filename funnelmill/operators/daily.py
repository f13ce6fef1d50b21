"""Operators on data already aggregated to one row per key and ``metric_date``.

At this grain the number of days bounds the row count of every key, including hot keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    sequence,
    unix_date,
    when,
)

from funnelmill.days import Days
from funnelmill.functions import ColumnOrName
from funnelmill.operators.combine import union_by_name


def clamp_to_date_range(days: Days, date_col: ColumnOrName) -> Column:
    """Clamp a date to the range of ``days`` and alias it as ``metric_date``. Null maps to the first day.

    Assigning earlier history to the first day gives running totals their opening balance.
    """
    return least(greatest(date_col, lit(days.first)), lit(days.last)).alias(
        "metric_date"
    )


def fill_missing_days(
    sparse_df: DataFrame, keys: Sequence[str], days: Days
) -> DataFrame:
    """Return one row per key for every day in the range of ``days``, zero-filling the measures of missing days.

    All dates in ``sparse_df`` must fall within that range.
    """
    date_col = col("metric_date")
    window = Window.partitionBy(*keys).orderBy(date_col)
    fill_start = when(lag(date_col).over(window).isNull(), lit(days.first)).otherwise(
        date_col
    )
    fill_end = coalesce(date_sub(lead(date_col).over(window), 1), lit(days.last))
    measures = [
        name for name in sparse_df.columns if name not in (*keys, "metric_date")
    ]
    return (
        sparse_df.withColumn(
            "_offsets",
            sequence(datediff(fill_start, date_col), datediff(fill_end, date_col)),
        )
        .withColumn("_offset", explode("_offsets"))
        .select(
            date_add(date_col, "_offset").alias("metric_date"),
            *keys,
            *[
                when(col("_offset") == 0, col(name)).otherwise(0).alias(name)
                for name in measures
            ],
        )
    )


def running_total(value_col: ColumnOrName, *keys: str) -> Column:
    """Return the cumulative sum per key, up to and including the row's date."""
    return F.sum(value_col).over(Window.partitionBy(*keys).orderBy("metric_date"))


def expand_lookback(
    daily_df: DataFrame, days: Days, most: int, step: int = 1
) -> DataFrame:
    """For each date in ``days``, emit the rows from 0, ``step``, ... up to ``most`` days earlier.

    ``metric_date`` becomes the reporting date and ``days_back`` holds the offset. Aggregating the
    result gives trailing metrics without a window over the whole series.
    """
    return (
        daily_df.withColumn(
            "days_back", explode(sequence(lit(0), lit(most), lit(step)))
        )
        .withColumn("metric_date", date_add("metric_date", "days_back"))
        .where(days.hold())
    )


def join_trailing_days(
    anchors_df: DataFrame, events_df: DataFrame, key: str, window_days: int
) -> DataFrame:
    """Left-join each anchor row to its key's events in the ``window_days`` days ending on the anchor's date.

    Dates are binned by the window length, so each anchor is compared with at most two bins instead of
    the key's full history. An anchor may produce a row with null event columns alongside real matches.
    """

    def get_date_bin(date_col: ColumnOrName) -> Column:
        return floor(unix_date(date_col) / window_days)

    window_start = date_sub("metric_date", window_days - 1)
    anchors_df = anchors_df.withColumn(
        "_block",
        explode(sequence(get_date_bin(window_start), get_date_bin("metric_date"))),
    )
    events_df = events_df.withColumnsRenamed({key: "_key", "metric_date": "_day"})
    join_conditions = [col(key) == col("_key"), col("_block") == get_date_bin("_day")]
    in_window = col("_day").between(window_start, col("metric_date"))
    return anchors_df.join(events_df, [*join_conditions, in_window], "left").drop(
        "_block", "_key", "_day"
    )


def join_as_of(
    anchors_df: DataFrame, events_df: DataFrame, key: str, value_col: str
) -> DataFrame:
    """Add the key's latest non-null ``value_col`` on or before each anchor row's date, or null if there is none."""
    window = Window.partitionBy(key).orderBy("metric_date", "_is_anchor")
    return (
        union_by_name(
            anchors_df.withColumn("_is_anchor", lit(True)),
            events_df.withColumn("_is_anchor", lit(False)),
        )
        .withColumn(value_col, last(value_col, ignorenulls=True).over(window))
        .where("_is_anchor")
        .select(*anchors_df.columns, value_col)
    )
