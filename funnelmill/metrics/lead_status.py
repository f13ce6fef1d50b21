"""Daily snapshot of lead counts and average lead age per CRM status."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, unix_date

from funnelmill.days import Day, Days
from funnelmill.defaults import QUARTER_START, RUN_DATE
from funnelmill.functions.numbers import ratio, total
from funnelmill.functions.sales import or_unknown
from funnelmill.functions.times import day_of
from funnelmill.metrics.metric import Metric
from funnelmill.operators.daily import (
    clamp_to_date_range,
    fill_missing_days,
    running_total,
)
from funnelmill.sources import Crm, Source
from funnelmill.warehouse import Field, Table, Target
from funnelmill.warehouse.table import METRIC_DATE, measure_fields

LEAD_STAGE_SNAPSHOT = Table(
    "lead_stage_snapshot",
    [
        METRIC_DATE,
        Field("status", "string", required=True),
        *measure_fields("bigint", "leads_in_status"),
        Field("avg_age_days", "double"),
    ],
    key=["metric_date", "status"],
    day="metric_date",
)


def build_status_snapshot(crm: Crm, days: Days) -> DataFrame:
    """Return one row per day and status. Every lead row is counted on every day, with age 0 before its creation.

    The total age of the n leads created by day d is n * d minus the sum of their creation days.
    Both terms come from running totals, so the leads are scanned once regardless of the number of days.
    """
    created_date = day_of("created_at")
    is_created_by_end = created_date <= days.last
    daily_counts = (
        crm.read("leads", "status", "created_at")
        .groupBy(clamp_to_date_range(days, created_date), or_unknown("status"))
        .agg(
            count("*").alias("rows"),
            count(created_date).alias("dated"),
            count_if(is_created_by_end).alias("arrived"),
            total(unix_date(created_date), where=is_created_by_end).alias(
                "arrival_days"
            ),
        )
    )
    status_window = Window.partitionBy("status")
    total_age = running_total("arrived", "status") * unix_date(
        "metric_date"
    ) - running_total("arrival_days", "status")
    return (
        fill_missing_days(daily_counts, ["status"], days)
        .select(
            "metric_date",
            "status",
            F.sum("rows").over(status_window).alias("leads_in_status"),
            ratio(total_age, F.sum("dated").over(status_window)).alias("avg_age_days"),
        )
        .where(days.hold())
    )


STATUS_SNAPSHOT = Metric(LEAD_STAGE_SNAPSHOT, build_status_snapshot)


def lead_stage_snapshot(
    spark: SparkSession,
    source: Source,
    first_day: Day = QUARTER_START,
    last_day: Day = RUN_DATE,
    warehouse: Target = None,
) -> DataFrame:
    """Recompute the lead count and average lead age per CRM status for a day or a date range."""
    return STATUS_SNAPSHOT.run(
        spark, source, Days.between(first_day, last_day), warehouse
    )
