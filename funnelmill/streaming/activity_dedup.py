"""Streaming deduplication that writes each activity exactly once."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from funnelmill.days import Days
from funnelmill.functions.times import interval
from funnelmill.operators.checkpoints import checkpoint
from funnelmill.operators.combine import anti_join_null_safe
from funnelmill.session import run_concurrently
from funnelmill.sources import Source
from funnelmill.sources.schemas import SCHEMAS
from funnelmill.streaming.job import DEFAULT_DELIVERIES, StreamJob
from funnelmill.warehouse import Table, Target, Transaction
from funnelmill.warehouse.table import fields

ALLOWED_LATENESS = timedelta(days=7)

# Rows that match on all of these columns are duplicates.
DEDUP_KEY = ["activity_id", "lead_id", "rep_id", "activity_ts", "activity_type"]

UNIQUE_ACTIVITIES = Table(
    "unique_activities",
    fields(**{name: SCHEMAS["activities"][name] for name in DEDUP_KEY}),
    key=DEDUP_KEY,
    day="activity_ts",
    check_key=False,
)

LATE_ACTIVITIES = Table(
    "late_activities", fields(**SCHEMAS["activities"], reason="string")
)


def _with_rejection_reason(activities: DataFrame) -> DataFrame:
    ts = col("activity_ts")
    reason = when(ts.isNull(), "undated").when(
        col("loaded_at") > ts + interval(ALLOWED_LATENESS), "late"
    )
    return activities.withColumn("reason", reason)


def _write_batch(transaction: Transaction, batch: DataFrame) -> None:
    """Append a micro-batch's new activities to ``UNIQUE_ACTIVITIES`` and its rejected rows to ``LATE_ACTIVITIES``.

    Duplicates share an event date, so the batch is compared only with stored rows that match its dates and IDs.
    Watermark-based state is not sufficient: a future-dated activity may be redelivered at any point up to
    its event time.
    """
    accepted = checkpoint(
        batch.where(col("reason").isNull()).select(*DEDUP_KEY).distinct()
    )
    existing_df = transaction.read(
        UNIQUE_ACTIVITIES, Days.found_in(accepted.rows, "activity_ts")
    )
    new_df = anti_join_null_safe(
        accepted.rows, accepted.sieve(existing_df, ["activity_id"]), DEDUP_KEY
    )
    run_concurrently(
        transaction.spark,
        [
            partial(transaction.append, UNIQUE_ACTIVITIES, new_df),
            partial(
                transaction.append,
                LATE_ACTIVITIES,
                batch.where(col("reason").isNotNull()),
            ),
        ],
    )


ACTIVITY_DEDUP_STREAM = StreamJob(
    UNIQUE_ACTIVITIES,
    {"activities": list(SCHEMAS["activities"])},
    _with_rejection_reason,
    _write_batch,
)


def stream_activity_dedup(
    spark: SparkSession,
    source: Source,
    deliveries: int = DEFAULT_DELIVERIES,
    warehouse: Target = None,
) -> DataFrame:
    """Stream activities into a deduplicated table, quarantining rows that lack a timestamp or are over a week late."""
    return ACTIVITY_DEDUP_STREAM.replay(spark, source, deliveries, warehouse)
