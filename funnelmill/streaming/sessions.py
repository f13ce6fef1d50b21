"""Sessionize each lead's interactions using a 30-minute inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    session_window,
    size,
    when,
    xxhash64,
)

from funnelmill.functions.times import interval, to_instant
from funnelmill.operators.combine import union_by_name
from funnelmill.sources import Source
from funnelmill.streaming.job import DEFAULT_DELIVERIES, StreamJob
from funnelmill.warehouse import Table, Target, Transaction
from funnelmill.warehouse.table import LEAD_ID, fields

SESSION_GAP = "30 minutes"
ALLOWED_LATENESS = timedelta(days=7)

SESSIONS = Table(
    "interaction_sessions",
    [
        LEAD_ID,
        *fields(session_start="timestamp_ntz", session_end="timestamp_ntz"),
        *fields(interaction_count="bigint", channel_count="bigint"),
    ],
    key=["lead_id", "session_start"],
    day="session_start",
    check_key=False,
)


def final_sessions(interactions: DataFrame, heartbeats: DataFrame) -> DataFrame:
    """Emit each session once, when no row within the allowed lateness can still change it.

    The watermark must not run ahead of load time. Interactions with an event time after their load time
    are therefore unioned in after ``withWatermark``, so they cannot advance it and cause on-time rows
    to be dropped.
    """
    event_time = col("interaction_ts")
    loaded_at = col("loaded_at")
    is_accepted = col("lead_id").isNotNull() & (
        loaded_at <= event_time + interval(ALLOWED_LATENESS)
    )
    accepted = interactions.where(is_accepted).withColumn(
        "instant", to_instant(event_time)
    )
    heartbeats = heartbeats.withColumn("instant", to_instant(loaded_at))
    # The extra second keeps a session open for a row that arrives exactly at the lateness limit.
    delay = f"{ALLOWED_LATENESS.total_seconds() + 1:.0f} seconds"
    watermarked = union_by_name(
        heartbeats, accepted.where(event_time <= loaded_at)
    ).withWatermark("instant", delay)
    return (
        union_by_name(watermarked, accepted.where(event_time > loaded_at))
        .groupBy("lead_id", session_window("instant", SESSION_GAP))
        .agg(
            F.min(event_time).alias("session_start"),
            F.max(event_time).alias("session_end"),
            count(event_time).alias("interaction_count"),
            # Streaming does not support distinct counts. Hashing limits the state to eight bytes per channel.
            size(
                collect_set(when(col("channel").isNotNull(), xxhash64("channel")))
            ).alias("channel_count"),
        )
        .where(col("interaction_count") > 0)
        .select(*SESSIONS.columns)
    )


def _append_sessions(transaction: Transaction, sessions: DataFrame) -> None:
    transaction.append(SESSIONS, sessions)


SESSION_STREAM = StreamJob(
    SESSIONS,
    {"interactions": ("lead_id", "interaction_ts", "channel", "loaded_at")},
    final_sessions,
    _append_sessions,
    holds_back=True,
    # Merge sessions within each partition before the shuffle, so a skewed catch-all lead is reduced to a few rows.
    settings={
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    },
)


def stream_interaction_sessions(
    spark: SparkSession,
    source: Source,
    deliveries: int = DEFAULT_DELIVERIES,
    warehouse: Target = None,
    close: bool = False,
) -> DataFrame:
    """Stream all interactions into sessions. A row up to a week late can still extend a session or merge two."""
    return SESSION_STREAM.replay(spark, source, deliveries, warehouse, close)
