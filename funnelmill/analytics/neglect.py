"""Reports on stalled opportunities and the backlog of departed reps."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, datediff, lit

from funnelmill.days import Day, as_day
from funnelmill.defaults import RUN_DATE
from funnelmill.functions.numbers import money, total
from funnelmill.functions.sales import is_open, equals_ignore_case
from funnelmill.functions.times import day_of
from funnelmill.ingest.versions import current_leads, current_opportunities
from funnelmill.metrics.credit import REP_DAY_KEY
from funnelmill.operators.combine import union_by_name, sum_by
from funnelmill.operators.skew import skew_join
from funnelmill.session import materialize
from funnelmill.sources import Source, open_crm

STALLED_AFTER_DAYS = 14


def stalled_opportunities(
    spark: SparkSession,
    source: Source,
    run_date: Day = RUN_DATE,
    stalled_after_days: int = STALLED_AFTER_DAYS,
) -> DataFrame:
    """Return open deals whose lead was never touched or was last touched at least ``stalled_after_days`` days ago.

    Uses the latest version of each deal as of the end of ``run_date``, so historical results are
    reproducible. ``is_overdue`` flags deals whose close date has passed.
    """
    run_date = as_day(run_date)
    crm = open_crm(spark, source).loaded_before(run_date + timedelta(days=1))
    deals = current_opportunities(crm).select(
        "opp_id", "lead_id", "stage_name", "amount", "close_date"
    )
    last_touches = (
        crm.dated("activities", "lead_id", "activity_ts")
        .where(col("metric_date") <= run_date)
        .groupBy("lead_id")
        .agg(F.max("activity_ts").alias("last_touch_at"))
    )
    return (
        skew_join(
            deals.where(is_open()),
            last_touches,
            "lead_id",
            crm.hot_keys("opportunities", "lead_id"),
        )
        .select(
            *deals.columns,
            "last_touch_at",
            datediff(lit(run_date), day_of("last_touch_at")).alias("quiet_days"),
            coalesce(day_of("close_date") < run_date, lit(False)).alias("is_overdue"),
        )
        .where(col("quiet_days").isNull() | (col("quiet_days") >= stalled_after_days))
    )


def departed_rep_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each departed rep's open leads and deals, plus leads and touches dated after their last day.

    Leads and deals are deduplicated to their latest loaded version, and a deal belongs to the current
    owner of its lead. A lead is open unless its status is 'Converted' or 'Disqualified'.
    """
    crm = open_crm(spark, source)
    latest_leads = materialize(current_leads(crm))
    is_closed = equals_ignore_case("status", "Converted") | equals_ignore_case(
        "status", "Disqualified"
    )
    leads = latest_leads.groupBy(
        day_of("created_at").alias("metric_date"), "rep_id"
    ).agg(count("*").alias("leads"), count_if(~is_closed).alias("open_leads"))
    touches = (
        crm.dated("activities", "rep_id")
        .groupBy(*REP_DAY_KEY)
        .agg(count("*").alias("touches"))
    )
    deal_totals = (
        current_opportunities(crm)
        .where(is_open())
        .groupBy("lead_id")
        .agg(count("*").alias("open_deals"), F.sum("amount").alias("open_amount"))
    )
    deals = sum_by(
        ["rep_id"],
        deal_totals.join(latest_leads, "lead_id").select(
            "rep_id", "open_deals", "open_amount"
        ),
    )

    departed_reps = crm.read("reps", "rep_id", "rep_name", "left_on").where(
        col("left_on").isNotNull()
    )
    after_leaving = col("metric_date") > col("left_on")
    return (
        departed_reps.join(union_by_name(leads, touches, deals), "rep_id", "left")
        .groupBy(*departed_reps.columns)
        .agg(
            total("open_leads").alias("open_leads"),
            total("open_deals").alias("open_deals"),
            money(F.sum("open_amount")).alias("open_amount"),
            total("leads", where=after_leaving).alias("leads_after_leaving"),
            total("touches", where=after_leaving).alias("touches_after_leaving"),
        )
    )
