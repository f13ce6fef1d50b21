"""The daily funnel per lead source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from funnelmill.days import Day, Days
from funnelmill.defaults import QUARTER_START, RUN_DATE
from funnelmill.functions.sales import or_unknown, equals_ignore_case
from funnelmill.metrics.credit import attribute_opportunities, credits_by_source_and_rep
from funnelmill.metrics.metric import Metric
from funnelmill.operators.combine import sum_by
from funnelmill.operators.daily import (
    clamp_to_date_range,
    fill_missing_days,
    running_total,
)
from funnelmill.sources import Crm, Source
from funnelmill.warehouse import Field, Table, Target
from funnelmill.warehouse.table import METRIC_DATE, measure_fields

DAILY_LEAD_FUNNEL = Table(
    "daily_lead_funnel",
    [
        METRIC_DATE,
        Field("lead_source", "string", required=True),
        *measure_fields("bigint", "total_leads", "new_leads", "sqls", "opps_created"),
    ],
    key=["metric_date", "lead_source"],
    day="metric_date",
)


def build_lead_funnel(
    crm: Crm, days: Days, credits: DataFrame | None = None
) -> DataFrame:
    """Return one row per day for each source with leads to date or opportunities on that day.

    ``sqls`` (sales-qualified leads) counts the day's new leads whose current status is 'Qualified'.
    Null sources and opportunities with no matching lead are reported under 'Unknown'.
    """
    is_new = col("metric_date") >= days.first
    leads = (
        crm.dated("leads", "lead_source", "status")
        .where(col("metric_date") <= days.last)
        .groupBy(clamp_to_date_range(days, "metric_date"), or_unknown("lead_source"))
        .agg(
            count("*").alias("added"),
            count_if(is_new).alias("new_leads"),
            count_if(is_new & equals_ignore_case("status", "Qualified")).alias("sqls"),
        )
    )
    deals = (
        attribute_opportunities(crm, days, "lead_source")
        if credits is None
        else credits
    )
    daily_totals = sum_by(
        ["metric_date", "lead_source"],
        leads,
        deals.select("metric_date", or_unknown("lead_source"), "opps_created"),
    )
    return (
        fill_missing_days(daily_totals, ["lead_source"], days)
        .withColumn("total_leads", running_total("added", "lead_source"))
        .where(days.hold() & ((col("total_leads") > 0) | (col("opps_created") > 0)))
        .select(*DAILY_LEAD_FUNNEL.columns)
    )


LEAD_FUNNEL = Metric(
    DAILY_LEAD_FUNNEL, build_lead_funnel, basis=credits_by_source_and_rep
)


def daily_lead_funnel(
    spark: SparkSession,
    source: Source,
    first_day: Day = QUARTER_START,
    last_day: Day = RUN_DATE,
    warehouse: Target = None,
) -> DataFrame:
    """Recompute leads to date, new and qualified leads, and opportunities per source for a day or a date range."""
    return LEAD_FUNNEL.run(spark, source, Days.between(first_day, last_day), warehouse)
