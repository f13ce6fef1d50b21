"""Alerts for new leads that get no response from a rep within 24 hours.

A case is a distinct (lead_id, created_at) pair. A stream-stream join would match all of a lead's cases
with all of its activities in a single task. Instead, each activity is mapped to the interval of creation
times for which it counts as a response. Overlapping intervals are merged before any shuffle, and a case
is answered if an interval contains its creation time.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    when,
)

from funnelmill.functions.times import (
    epoch_micros,
    from_epoch_micros,
    interval,
    time_bucket,
)
from funnelmill.operators.combine import union_by_name
from funnelmill.session import run_concurrently
from funnelmill.sources import Source
from funnelmill.streaming.inbox import HEARTBEATS
from funnelmill.streaming.job import DEFAULT_DELIVERIES, StreamJob
from funnelmill.warehouse import Table, Target, Transaction
from funnelmill.warehouse.table import LEAD_ID, fields

HOUR = timedelta(hours=1)
WEEK = timedelta(weeks=1)
RESPONSE_TARGET = timedelta(hours=24)
# A case and its response count only if they are loaded within this time of the lead's creation.
LOAD_DEADLINE = timedelta(hours=72)

_FEEDS = {
    "leads": ("lead_id", "created_at", "loaded_at"),
    "activities": ("lead_id", "activity_ts", "loaded_at"),
}
_CASE_KEY = ["lead_id", "created_at"]
_WATERMARKS_KEY = "response_alert_clocks"
_INITIAL_WATERMARK = -(2**56)

RESPONSE_ALERTS = Table(
    "response_alerts",
    [LEAD_ID, *fields(created_at="timestamp_ntz", due_at="timestamp_ntz")],
    key=_CASE_KEY,
    day="created_at",
    check_key=False,
)
OPEN_CASES = Table(
    "response_open_cases", [LEAD_ID, *fields(created_at="timestamp_ntz")]
)
RESPONSE_INTERVALS = Table(
    "response_answer_spans",
    [LEAD_ID, *fields(earliest="timestamp_ntz", latest="timestamp_ntz")],
)


def _union_feeds(**feeds: DataFrame) -> DataFrame:
    return union_by_name(
        *[df.withColumn("feed", lit(name)) for name, df in feeds.items()]
    )


def _write_batch(transaction: Transaction, arrivals: DataFrame) -> None:
    """Finalize cases whose load deadline is behind the watermark, and evict state that later cases cannot need."""
    watermark = _advance_watermark(transaction, arrivals)
    arrivals = arrivals.where(F.col("lead_id").isNotNull())
    is_on_time = F.col("loaded_at") <= F.col("created_at") + interval(LOAD_DEADLINE)
    cases = union_by_name(
        transaction.read(OPEN_CASES), arrivals.where(is_on_time).select(*_CASE_KEY)
    ).distinct()
    intervals = union_by_name(
        transaction.read(RESPONSE_INTERVALS), _build_response_intervals(arrivals)
    )

    def is_expired(time_col: str) -> Column:
        return F.col(time_col) < from_epoch_micros(lit(watermark)) - interval(
            LOAD_DEADLINE
        )

    alerts = find_unanswered_cases(
        cases.where(is_expired("created_at")), _merge_intervals(intervals)
    )
    alerts = alerts.withColumn(
        "due_at", F.col("created_at") + interval(RESPONSE_TARGET)
    )
    run_concurrently(
        transaction.spark,
        [
            partial(transaction.append, RESPONSE_ALERTS, alerts),
            partial(
                transaction.overwrite,
                OPEN_CASES,
                cases.where(~is_expired("created_at")),
            ),
            partial(
                transaction.overwrite,
                RESPONSE_INTERVALS,
                _merge_intervals(intervals.where(~is_expired("latest"))),
            ),
        ],
    )


def _advance_watermark(transaction: Transaction, arrivals: DataFrame) -> int:
    """Update per-feed watermarks and return the time, in epoch microseconds, before which both feeds are complete."""
    watermarks = dict(
        transaction.bookmark(
            _WATERMARKS_KEY, dict.fromkeys((*_FEEDS, HEARTBEATS), _INITIAL_WATERMARK)
        )
    )
    for feed, max_loaded_at in (
        arrivals.groupBy("feed").agg(epoch_micros(F.max("loaded_at"))).collect()
    ):
        watermarks[feed] = max(watermarks[feed], max_loaded_at)
    transaction.set_bookmark(_WATERMARKS_KEY, watermarks)
    return max(min(watermarks[feed] for feed in _FEEDS), watermarks[HEARTBEATS])


def _build_response_intervals(arrivals: DataFrame) -> DataFrame:
    touch_ts = F.col("activity_ts")
    earliest = greatest(
        touch_ts - interval(RESPONSE_TARGET),
        F.col("loaded_at") - interval(LOAD_DEADLINE),
    )
    return arrivals.where(earliest <= touch_ts).select(
        "lead_id", earliest.alias("earliest"), touch_ts.alias("latest")
    )


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge each lead's intervals that start in the same hour and end in a later one, since they must overlap."""
    first_hour, last_hour = (time_bucket(col, HOUR) for col in ("earliest", "latest"))
    intra_hour_start = when(first_hour == last_hour, F.col("earliest"))
    return (
        intervals.groupBy("lead_id", first_hour, intra_hour_start)
        .agg(F.min("earliest").alias("earliest"), F.max("latest").alias("latest"))
        .select(*RESPONSE_INTERVALS.columns)
    )


def find_unanswered_cases(cases: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return cases that no interval covers, using a running maximum of interval ends per lead and hour.

    An interval is exploded only into the hourly buckets in which its lead has a case. These are looked up
    in an array per lead and week, whose size is bounded by the hours in a week. Most intervals cover no
    case and are dropped before the window function.
    """
    first_hour, last_hour, created_hour = (
        time_bucket(col, HOUR) for col in ("earliest", "latest", "created_at")
    )
    first_week, last_week, created_week = (
        time_bucket(col, WEEK) for col in ("earliest", "latest", "created_at")
    )
    cases = cases.withColumn("hour", created_hour)
    case_hours = cases.groupBy("lead_id", created_week.alias("week")).agg(
        collect_set("hour").alias("hours")
    )
    covered_hours = F.filter(
        "hours", lambda hour: (hour >= first_hour) & (hour <= last_hour)
    )
    intervals = (
        intervals.withColumn("week", explode(sequence(first_week, last_week)))
        .join(case_hours, ["lead_id", "week"])
        .select(*RESPONSE_INTERVALS.columns, explode(covered_hours).alias("hour"))
    )
    lead_hour_window = Window.partitionBy("lead_id", "hour").orderBy(
        coalesce("created_at", "earliest")
    )
    return (
        union_by_name(cases, intervals)
        .withColumn("reach", F.max("latest").over(lead_hour_window))
        .where(
            F.col("created_at").isNotNull()
            & (F.col("reach").isNull() | (F.col("reach") < F.col("created_at")))
        )
        .select(*_CASE_KEY)
    )


RESPONSE_ALERT_STREAM = StreamJob(
    RESPONSE_ALERTS, _FEEDS, _union_feeds, _write_batch, holds_back=True
)


def stream_response_alerts(
    spark: SparkSession,
    source: Source,
    deliveries: int = DEFAULT_DELIVERIES,
    warehouse: Target = None,
    close: bool = False,
) -> DataFrame:
    """Stream leads and activities into one alert for each new lead with no touch within 24 hours.

    An alert is emitted only after the load deadline for responses has passed, so it is never retracted.
    """
    return RESPONSE_ALERT_STREAM.replay(spark, source, deliveries, warehouse, close)
