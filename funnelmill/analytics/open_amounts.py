"""Reports on weekly changes in open deal value and deal totals by industry."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lag, lit, when

from funnelmill.days import Day, Days, as_day
from funnelmill.defaults import QUARTER_START, RUN_DATE
from funnelmill.functions.numbers import money, or_zero
from funnelmill.functions.sales import is_lost, is_won
from funnelmill.functions.times import period_start
from funnelmill.operators.combine import latest_by, sum_by
from funnelmill.sources import Source, open_crm
from funnelmill.sources.query import query_source

DEALS_BY_INDUSTRY = """
    SELECT industry, stage_name, sum(opps) AS opps, CAST(sum(amount) AS DECIMAL(24, 2)) AS total_amount,
        max(last_close_at) AS last_close_at
    FROM (
        SELECT account_id, stage_name, count(*) AS opps, sum(amount) AS amount, max(close_date) AS last_close_at
        FROM opportunities
        WHERE date(close_date) BETWEEN :first_day AND :last_day AND stage_name IS DISTINCT FROM :skipped_stage
        GROUP BY account_id, stage_name
    ) LEFT JOIN accounts USING (account_id)
    GROUP BY industry, stage_name"""


def deals_by_industry(
    spark: SparkSession,
    source: Source,
    first_day: Day = QUARTER_START,
    last_day: Day = RUN_DATE,
    skipped_stage: str = "Won't Renew",
) -> DataFrame:
    """Aggregate opportunity rows closing in the date range by industry and stage name, using ``query_source``."""
    params = {
        "first_day": as_day(first_day),
        "last_day": as_day(last_day),
        "skipped_stage": skipped_stage,
    }
    return query_source(spark, source, DEALS_BY_INDUSTRY, params)


def open_amount_bridge(
    spark: SparkSession,
    source: Source,
    first_day: Day = date(2025, 6, 30),
    last_day: Day = date(2025, 12, 29),
) -> DataFrame:
    """Reconcile the opening and closing amounts of open deals for each week that overlaps the date range.

    A deal's state is its latest row loaded before the Monday boundary. Closing = opening + new + reopened
    + resized - won - lost. ``resized_amount`` is the change in deals that were open at the start of the week;
    the other movements use end-of-week amounts. A deal contributes rows only for weeks in which it was loaded,
    and a running total carries the balance forward.
    """
    weeks = Days(
        day - timedelta(days=day.weekday()) for day in Days.between(first_day, last_day)
    )
    order_cols = ("loaded_at", "amount", "close_date", "stage_name")
    load_week = greatest(
        period_start("loaded_at", "week"), lit(weeks.first - timedelta(weeks=1))
    )
    crm = open_crm(spark, source).loaded_before(weeks.last + timedelta(weeks=1))
    versions = crm.read("opportunities", "opp_id", *order_cols)
    states = latest_by(
        versions.withColumn("metric_date", load_week),
        ["opp_id", "metric_date"],
        order_cols,
    )

    amount = or_zero("amount")
    outcome = when(is_won(), "won").when(is_lost(), "lost").otherwise("open")
    deal_window = Window.partitionBy("opp_id").orderBy("metric_date")
    prev_amount = lag(amount).over(deal_window)
    prev_outcome = lag(outcome, default="new").over(deal_window)
    was_new_or_open = prev_outcome.isin("new", "open")
    changes = {
        "new_amount": when(prev_outcome == "new", amount),
        "reopened_amount": when(~was_new_or_open & (outcome == "open"), amount),
        "resized_amount": when(prev_outcome == "open", amount - prev_amount),
        "won_amount": when(was_new_or_open & (outcome == "won"), amount),
        "lost_amount": when(was_new_or_open & (outcome == "lost"), amount),
    }
    weekly = sum_by(
        ["metric_date"],
        weeks.as_frame(spark),
        states.withColumns(changes).select("metric_date", *changes),
    )
    closing_amount = F.sum(_net_change()).over(Window.orderBy("metric_date"))
    return weekly.select(
        col("metric_date").alias("week_start"),
        money(closing_amount - _net_change()).alias("opening_amount"),
        *[money(name).alias(name) for name in changes],
        money(closing_amount).alias("closing_amount"),
    ).where(weeks.hold("week_start"))


def _net_change() -> Column:
    return expr(
        "new_amount + reopened_amount + resized_amount - won_amount - lost_amount"
    )
