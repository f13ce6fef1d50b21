"""Alerts for 15-minute windows in which a job has a high error rate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, window

from funnelmill.functions.sales import equals_ignore_case
from funnelmill.logs.summary import with_details
from funnelmill.sources import Source
from funnelmill.streaming.job import DEFAULT_DELIVERIES, StreamJob
from funnelmill.warehouse import Table, Target, Transaction
from funnelmill.warehouse.table import fields

WINDOW_DURATION = "15 minutes"
SLIDE_DURATION = "5 minutes"
MIN_ERRORS = 3

ERROR_ALERTS = Table(
    "error_alerts",
    fields(
        job_name="string",
        window_start="timestamp_ntz",
        events="bigint",
        errors="bigint",
    ),
    key=["job_name", "window_start"],
    check_key=False,
)


def period_counts(system_log: DataFrame) -> DataFrame:
    """Count events and errors per job and sliding window. No watermark is set, so late events are never dropped."""
    return (
        with_details(system_log)
        .groupBy("job_name", window("event_time", WINDOW_DURATION, SLIDE_DURATION))
        .agg(
            count("*").alias("events"),
            count_if(equals_ignore_case("log_level", "ERROR")).alias("errors"),
        )
        .select(
            "job_name", col("window.start").alias("window_start"), "events", "errors"
        )
    )


def _write_batch(transaction: Transaction, changed_periods: DataFrame) -> None:
    """Merge alerts. Error counts never decrease, but late successes can lower the error rate and retract an alert."""
    candidate_alerts = changed_periods.where(col("errors") >= MIN_ERRORS)
    transaction.merge(
        ERROR_ALERTS, candidate_alerts, deleted=col("errors") * 2 < col("events")
    )


ERROR_ALERT_STREAM = StreamJob(
    ERROR_ALERTS,
    {"system_log": ("event_time", "log_level", "extra_json")},
    period_counts,
    _write_batch,
    output_mode="update",
    arrival="log_id",
)


def stream_error_alerts(
    spark: SparkSession,
    source: Source,
    deliveries: int = DEFAULT_DELIVERIES,
    warehouse: Target = None,
) -> DataFrame:
    """Stream the system log into alerts for job windows with at least three errors and an error rate of 50% or more."""
    return ERROR_ALERT_STREAM.replay(spark, source, deliveries, warehouse)
