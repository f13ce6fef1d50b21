"""Company-wide lead volume, qualification, meetings and deals per day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from funnelmill.days import Days
from funnelmill.functions.sales import equals_ignore_case
from funnelmill.metrics.credit import daily_opportunities
from funnelmill.metrics.metric import Metric
from funnelmill.operators.combine import sum_by
from funnelmill.sources import Crm, Source
from funnelmill.warehouse import Field, Table, Target
from funnelmill.warehouse.table import CREATED_AT, METRIC_DATE, measure_fields

DAILY_LEAD_METRICS = Table(
    "daily_lead_metrics",
    [
        METRIC_DATE,
        *measure_fields(
            "int",
            "new_leads",
            "qualified_leads",
            "disqualified_leads",
            "meetings_scheduled",
        ),
        *measure_fields("int", "opportunities_created", "deals_won", "deals_lost"),
        Field("revenue_won", "decimal(12,2)", default=0),
        CREATED_AT,
    ],
    key=["metric_date"],
    day="metric_date",
)


def build_lead_metrics(crm: Crm, days: Days | None) -> DataFrame:
    """Return one row for each day with a new lead, a meeting or a closing opportunity."""
    leads = (
        crm.dated("leads", "status", days=days)
        .groupBy("metric_date")
        .agg(
            count("*").alias("new_leads"),
            count_if(equals_ignore_case("status", "Qualified")).alias(
                "qualified_leads"
            ),
            count_if(equals_ignore_case("status", "Disqualified")).alias(
                "disqualified_leads"
            ),
        )
    )
    meetings = (
        crm.dated("activities", "activity_type", days=days)
        .where(equals_ignore_case("activity_type", "Meeting"))
        .groupBy("metric_date")
        .agg(count("*").alias("meetings_scheduled"))
    )
    deals = daily_opportunities(crm, days).select(
        "metric_date",
        col("opps_created").alias("opportunities_created"),
        col("opps_won").alias("deals_won"),
        col("opps_lost").alias("deals_lost"),
        "revenue_won",
    )
    return sum_by(["metric_date"], leads, meetings, deals)


LEAD_METRICS = Metric(DAILY_LEAD_METRICS, build_lead_metrics)


def daily_lead_metrics(
    spark: SparkSession, source: Source, warehouse: Target = None
) -> DataFrame:
    """Rebuild the daily table of leads, qualification, meetings, deals and revenue over all history."""
    return LEAD_METRICS.run(spark, source, None, warehouse)
