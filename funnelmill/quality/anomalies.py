"""Anomaly detection for daily metrics and ID frequencies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    median,
    spark_partition_id,
    when,
)

from funnelmill.days import Day, Days
from funnelmill.defaults import YEAR_END
from funnelmill.functions.numbers import total
from funnelmill.metrics.volumes import count_rows_by_day
from funnelmill.operators.combine import union_by_name, sum_by
from funnelmill.operators.daily import expand_lookback
from funnelmill.sources import Source, open_crm

MONITORED_COUNTS = {
    "leads_created": "leads",
    "touches": "activities",
    "opps_created": "opportunities",
}
BASELINE_WEEKS = 8
ALERT_FACTOR = 2

MONITORED_ID_COLUMNS = (
    ("activities", "lead_id"),
    ("activities", "rep_id"),
    ("interactions", "lead_id"),
    ("leads", "account_id"),
)
# Midpoint between a clearly normal share of rows (0.1%) and a clearly anomalous one (0.2%).
CATCH_ALL_SHARE = 0.0015
# At this sketch size, the count error for any ID is at most 0.03% of the total rows.
MAX_TRACKED_IDS = 10_000
SKETCH_MERGE_PARTITIONS = 64


def metric_anomaly_alerts(
    spark: SparkSession,
    source: Source,
    first_day: Day = "2025-09-01",
    last_day: Day = YEAR_END,
) -> DataFrame:
    """Flag days when the lead, touch or opportunity count is above twice or below half the baseline.

    The baseline is the median for the same weekday over the previous eight weeks, so weekends and
    a single earlier spike do not trigger alerts.
    """
    crm = open_crm(spark, source)
    days = Days.between(first_day, last_day)
    history_days = days.span(lookback=7 * BASELINE_WEEKS)
    daily_counts = sum_by(
        ["metric_date"],
        history_days.as_frame(spark),
        *[
            count_rows_by_day(crm, table, name, history_days)
            for name, table in MONITORED_COUNTS.items()
        ],
    ).unpivot("metric_date", list(MONITORED_COUNTS), "metric_name", "value")

    is_past = col("days_back") > 0
    value = col("metric_value")
    baseline = col("baseline")
    alert = when(value > baseline * ALERT_FACTOR, "high").when(
        value * ALERT_FACTOR < baseline, "low"
    )
    return (
        expand_lookback(daily_counts, days, most=7 * BASELINE_WEEKS, step=7)
        .groupBy("metric_date", "metric_name")
        .agg(
            total("value", where=~is_past).alias("metric_value"),
            median(when(is_past, col("value"))).alias("baseline"),
        )
        .withColumn("alert", alert)
    )


def approx_catch_all_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Find heavy hitters in the monitored ID columns, such as catch-all leads, shared queues and large accounts.

    Each task builds a fixed-size frequent-items sketch, so raw IDs are never shuffled. Sketches are
    merged in two stages to avoid sending them all to a single task.
    """
    crm = open_crm(spark, source)
    ids = union_by_name(
        *[
            crm.read(table, column)
            .toDF("record_id")
            .dropna()
            .withColumn("column_name", lit(f"{table}.{column}"))
            for table, column in MONITORED_ID_COLUMNS
        ]
    )
    max_tracked = lit(MAX_TRACKED_IDS)
    # At most 1 / CATCH_ALL_SHARE IDs can reach the threshold, so setting k to twice that captures them all.
    top_k = call_function(
        "approx_top_k_estimate", "sketch", lit(int(2 / CATCH_ALL_SHARE))
    )
    return (
        ids.withColumn("merger", spark_partition_id() % SKETCH_MERGE_PARTITIONS)
        .groupBy("column_name", "merger")
        .agg(
            count("*").alias("rows"),
            call_function("approx_top_k_accumulate", "record_id", max_tracked).alias(
                "sketch"
            ),
        )
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("total_rows"),
            call_function("approx_top_k_combine", "sketch", max_tracked).alias(
                "sketch"
            ),
        )
        .select("column_name", "total_rows", inline(top_k))
        .where(col("count") >= col("total_rows") * CATCH_ALL_SHARE)
        .select(
            "column_name",
            col("item").alias("record_id"),
            "total_rows",
            col("count").alias("estimated_rows"),
        )
    )
