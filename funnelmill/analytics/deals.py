"""Reports on deal outcomes, pre-close activity and revenue attribution.

Deals are never joined to individual events. Both sides are pre-aggregated by lead and day,
so the work for a heavily skewed lead is bounded by the number of days.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from funnelmill.functions.numbers import money, or_zero, ratio, total
from funnelmill.functions.sales import is_lost, is_won, or_unknown, equals_ignore_case
from funnelmill.functions.times import period_start
from funnelmill.metrics.credit import assign_reps
from funnelmill.operators.combine import sum_by
from funnelmill.operators.daily import join_as_of, join_trailing_days
from funnelmill.operators.skew import skew_join
from funnelmill.sources import Crm, Source, open_crm

TOUCH_LOOKBACK_DAYS = 30
ATTRIBUTION_DAYS = 90
UNATTRIBUTED = "Unattributed"

_LEAD_DAY_KEYS = ["lead_id", "metric_date"]


def opportunity_outcomes_by_stage(spark: SparkSession, source: Source) -> DataFrame:
    """Return each stage name's won/lost classification, deal counts and total amount."""
    return (
        open_crm(spark, source)
        .read("opportunities", "stage_name", "lead_id", "close_date", "amount")
        .groupBy("stage_name")
        .agg(
            is_won().alias("is_won"),
            is_lost().alias("is_lost"),
            count("*").alias("opps"),
            count_distinct("lead_id").alias("distinct_leads"),
            count_if(col("close_date").isNull()).alias("undated_opps"),
            money(F.sum("amount")).alias("total_amount"),
        )
    )


def touches_before_close(spark: SparkSession, source: Source) -> DataFrame:
    """For each dated opportunity row, summarize its lead's activities in the 30 days ending on the close date."""
    crm = open_crm(spark, source)
    deals = crm.dated("opportunities", "opp_id", "lead_id", "close_date", "stage_name")
    daily_activity = (
        _read_events_for_deals(deals, crm, "activities", "activity_ts", "activity_type")
        .groupBy(*_LEAD_DAY_KEYS)
        .agg(
            count("*").alias("touches"),
            count_if(equals_ignore_case("activity_type", "Meeting")).alias("meetings"),
            F.max("activity_ts").alias("last_touch_at"),
        )
    )
    trailing_activity = (
        join_trailing_days(
            deals.select(*_LEAD_DAY_KEYS).distinct(),
            daily_activity,
            "lead_id",
            TOUCH_LOOKBACK_DAYS,
        )
        .groupBy(*_LEAD_DAY_KEYS)
        .agg(
            F.sum("touches").alias("touches"),
            F.sum("meetings").alias("meetings"),
            count("touches").alias("active_days"),
            F.max("last_touch_at").alias("last_touch_at"),
        )
    )
    return skew_join(
        deals,
        trailing_activity,
        _LEAD_DAY_KEYS,
        crm.hot_keys("opportunities", "lead_id"),
    ).select(
        "opp_id",
        "lead_id",
        "close_date",
        is_won().alias("is_won"),
        *[or_zero(name).alias(name) for name in ("touches", "meetings", "active_days")],
        "last_touch_at",
    )


def last_touch_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Attribute monthly won deals and revenue to the rep who last touched the lead on or before the close date.

    Timestamp ties are broken by the smallest rep id. Deals with no touch, or whose last
    touch has no known rep, are attributed to the unassigned rep.
    """
    crm = open_crm(spark, source)
    won_deals = crm.dated("opportunities", "lead_id", "amount", "stage_name").where(
        is_won()
    )
    # Bitwise NOT reverses the sort order of the ids while nulls still sort lowest.
    sort_key = struct("activity_ts", bitwise_not("rep_id").alias("inverted_rep_id"))
    daily_last_touches = (
        _read_events_for_deals(won_deals, crm, "activities", "activity_ts", "rep_id")
        .groupBy(*_LEAD_DAY_KEYS)
        .agg(F.max(sort_key).alias("touch"))
    )
    monthly_totals = (
        join_as_of(
            _aggregate_by_lead_and_day(won_deals),
            daily_last_touches,
            "lead_id",
            "touch",
        )
        .groupBy(
            period_start("metric_date", "month").alias("month_start"),
            bitwise_not("touch.inverted_rep_id").alias("rep_id"),
        )
        .agg(
            total("deals").alias("deals_won"),
            total("deals", where=col("touch").isNull()).alias("untouched_deals"),
            total("amount").alias("revenue_won"),
        )
    )
    attributed = sum_by(
        ["month_start", "rep_id"], assign_reps(monthly_totals, crm).drop("rep_name")
    )
    return attributed.withColumn("revenue_won", money("revenue_won"))


def channel_revenue_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Attribute monthly won deals and revenue to channels, linearly over each lead's last 90 days of interactions.

    Only deals with a positive amount are included. Deals with no interactions are fully credited to 'Unattributed'.
    """
    crm = open_crm(spark, source)
    won_deals = crm.dated("opportunities", "lead_id", "amount", "stage_name").where(
        is_won() & (col("amount") > 0)
    )
    daily_channel_counts = (
        _read_events_for_deals(won_deals, crm, "interactions", "channel")
        .groupBy(*_LEAD_DAY_KEYS, or_unknown("channel"))
        .count()
    )
    total_count = F.sum("interactions").over(Window.partitionBy(*_LEAD_DAY_KEYS))
    return (
        join_trailing_days(
            _aggregate_by_lead_and_day(won_deals),
            daily_channel_counts,
            "lead_id",
            ATTRIBUTION_DAYS,
        )
        .groupBy(*_LEAD_DAY_KEYS, "deals", "amount", "channel")
        .agg(F.sum("count").alias("interactions"))
        .withColumn(
            "share",
            when(total_count.isNull(), 1.0).otherwise(
                ratio("interactions", total_count)
            ),
        )
        .where(col("share").isNotNull())
        .groupBy(
            period_start("metric_date", "month").alias("month_start"),
            coalesce("channel", lit(UNATTRIBUTED)).alias("channel"),
        )
        .agg(
            F.sum(col("share") * col("deals")).alias("deal_credit"),
            F.sum(col("share") * col("amount")).alias("revenue_credit"),
        )
    )


def _aggregate_by_lead_and_day(deals: DataFrame) -> DataFrame:
    return deals.groupBy(*_LEAD_DAY_KEYS).agg(
        count("*").alias("deals"), F.sum("amount").alias("amount")
    )


def _read_events_for_deals(
    deals: DataFrame, crm: Crm, table: str, *columns: str
) -> DataFrame:
    """Read events for leads with a deal. Most have none, so filtering early shrinks later steps severalfold."""
    events = crm.dated(table, "lead_id", *columns)
    lead_ids = deals.select("lead_id").distinct()
    return skew_join(
        events, lead_ids, "lead_id", crm.hot_keys(table, "lead_id"), "left_semi"
    )
