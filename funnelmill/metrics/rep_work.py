"""Daily activity and opportunity metrics per rep. Records without a known rep are reported as 'Unassigned'."""

from pyspark.sql import DataFrame, SparkSession

from funnelmill.days import Day, Days
from funnelmill.defaults import QUARTER_START, RUN_DATE
from funnelmill.functions.numbers import MONEY_TOTAL_TYPE
from funnelmill.functions.sales import activity_counts
from funnelmill.metrics.credit import (
    REP_DAY_KEY,
    assign_reps,
    attribute_opportunities,
    credits_by_source_and_rep,
)
from funnelmill.metrics.metric import Metric
from funnelmill.operators.combine import union_by_name, sum_by
from funnelmill.sources import Crm, Source
from funnelmill.warehouse import Field, Table, Target
from funnelmill.warehouse.table import CREATED_AT, METRIC_DATE, REP_ID, measure_fields

REP_DAILY_ACTIVITY = Table(
    "rep_daily_activity",
    [
        METRIC_DATE,
        REP_ID,
        Field("rep_name", "string"),
        *measure_fields("bigint", "calls", "emails", "meetings", "total_activities"),
    ],
    key=REP_DAY_KEY,
    day="metric_date",
    check_key=False,
)

REP_DAILY_OPPORTUNITIES = Table(
    "rep_daily_opportunities",
    [
        METRIC_DATE,
        REP_ID,
        Field("rep_name", "string"),
        Field("opps_created", "bigint", default=0),
        Field("pipeline_created", MONEY_TOTAL_TYPE, default=0),
        Field("opps_won", "bigint", default=0),
        Field("revenue_won", MONEY_TOTAL_TYPE, default=0),
    ],
    key=REP_DAY_KEY,
    day="metric_date",
    check_key=False,
)

REP_DAILY_METRICS = Table(
    "rep_daily_metrics",
    [
        METRIC_DATE,
        REP_ID,
        *measure_fields(
            "int",
            "calls_made",
            "emails_sent",
            "meetings_held",
            "opps_created",
            "deals_won",
        ),
        Field("revenue_won", "decimal(12,2)", default=0),
        CREATED_AT,
    ],
    key=REP_DAY_KEY,
    day="metric_date",
)


def build_rep_activity(crm: Crm, days: Days | None) -> DataFrame:
    """Return one row per day for each rep with an activity that day."""
    return _sum_by_assigned_rep(crm, count_activities_by_rep(crm, days))


def build_rep_opportunities(
    crm: Crm, days: Days | None, credits: DataFrame | None = None
) -> DataFrame:
    """Return one row per day for each rep whose leads have an opportunity closing that day."""
    return _sum_by_assigned_rep(
        crm, _aggregate_rep_opportunities(crm, days, credits)
    ).drop("opps_lost")


def build_rep_metrics(crm: Crm, days: Days | None) -> DataFrame:
    """Return one row per day for each rep with an activity or an opportunity that day."""
    rename_map = {
        "calls": "calls_made",
        "emails": "emails_sent",
        "meetings": "meetings_held",
        "opps_won": "deals_won",
    }
    rep_daily_df = union_by_name(
        count_activities_by_rep(crm, days), _aggregate_rep_opportunities(crm, days)
    )
    totals = sum_by(REP_DAY_KEY, assign_reps(rep_daily_df, crm).drop("rep_name"))
    return totals.withColumnsRenamed(rename_map).select(
        *REP_DAY_KEY, *rename_map.values(), "opps_created", "revenue_won"
    )


REP_ACTIVITY = Metric(REP_DAILY_ACTIVITY, build_rep_activity)
REP_OPPORTUNITIES = Metric(
    REP_DAILY_OPPORTUNITIES, build_rep_opportunities, basis=credits_by_source_and_rep
)
REP_METRICS = Metric(REP_DAILY_METRICS, build_rep_metrics)


def rep_daily_activity(
    spark: SparkSession,
    source: Source,
    first_day: Day = QUARTER_START,
    last_day: Day = RUN_DATE,
    warehouse: Target = None,
) -> DataFrame:
    """Recompute each rep's calls, emails, meetings and total activities for a day or a date range."""
    return REP_ACTIVITY.run(spark, source, Days.between(first_day, last_day), warehouse)


def rep_daily_opportunities(
    spark: SparkSession,
    source: Source,
    first_day: Day = QUARTER_START,
    last_day: Day = RUN_DATE,
    warehouse: Target = None,
) -> DataFrame:
    """Recompute each rep's opportunity count, pipeline amount, wins and won revenue for a day or a date range."""
    return REP_OPPORTUNITIES.run(
        spark, source, Days.between(first_day, last_day), warehouse
    )


def rep_daily_metrics(
    spark: SparkSession, source: Source, warehouse: Target = None
) -> DataFrame:
    """Run a full refresh of the table that combines each rep's daily activity and deal metrics."""
    return REP_METRICS.run(spark, source, None, warehouse)


def count_activities_by_rep(crm: Crm, days: Days | None) -> DataFrame:
    """Count activities per day and raw ``rep_id``, including IDs that match no known rep."""
    return (
        crm.dated("activities", "rep_id", "activity_type", days=days)
        .groupBy(*REP_DAY_KEY)
        .agg(*activity_counts())
    )


def _aggregate_rep_opportunities(
    crm: Crm, days: Days | None, credits: DataFrame | None = None
) -> DataFrame:
    credits = (
        attribute_opportunities(crm, days, "rep_id") if credits is None else credits
    )
    return sum_by(REP_DAY_KEY, credits.drop("lead_source"))


def _sum_by_assigned_rep(crm: Crm, rep_daily_df: DataFrame) -> DataFrame:
    return sum_by([*REP_DAY_KEY, "rep_name"], assign_reps(rep_daily_df, crm))
