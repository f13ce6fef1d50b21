"""Funnel metrics aggregated over calendar periods and rolling windows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    greatest,
    inline,
    lit,
    struct,
)

from funnelmill.days import Day, Days
from funnelmill.defaults import HALF_YEAR_START, YEAR_END
from funnelmill.functions.numbers import money, ratio, total
from funnelmill.functions.times import period_start
from funnelmill.metrics.credit import daily_opportunities
from funnelmill.metrics.volumes import count_rows_by_day
from funnelmill.operators.combine import union_by_name, sum_by
from funnelmill.operators.daily import expand_lookback
from funnelmill.sources import Source, open_crm

GRAINS = ("week", "month", "quarter")
MAX_QUARTER_DAYS = 92


def funnel_period_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate funnel metrics by week, month, quarter and all time.

    Ratios and the distinct count of leads touched are not additive across days, so they are
    computed separately for each period.
    """
    crm = open_crm(spark, source)
    period_cols = ["grain", "period_start"]

    # Days in the same week and month map to the same periods, so pre-aggregate them to one row per lead.
    bucket_start = greatest(
        period_start("metric_date", "week"), period_start("metric_date", "month")
    )
    touches = (
        crm.dated("activities", "lead_id")
        .groupBy("lead_id", bucket_start.alias("metric_date"))
        .count()
        .repartition("lead_id")
        .select("lead_id", "count", _explode_periods())
        .groupBy("lead_id", *period_cols)
        .agg(F.sum("count").alias("touches"))
        .groupBy(*period_cols)
        .agg(F.sum("touches").alias("touches"), count("lead_id").alias("leads_touched"))
    )
    daily = union_by_name(
        count_rows_by_day(crm, "leads", "leads_created", None),
        daily_opportunities(crm, None),
    )
    return sum_by(
        period_cols, touches, daily.select("*", _explode_periods()).drop("metric_date")
    ).select(
        *period_cols,
        "leads_created",
        "touches",
        "leads_touched",
        "opps_created",
        "opps_won",
        "opps_lost",
        money("revenue_won").alias("revenue_won"),
        ratio("opps_created", "leads_created").alias("lead_to_opp_ratio"),
        ratio("opps_won", col("opps_won") + col("opps_lost")).alias("win_rate"),
    )


def funnel_rolling_trend(
    spark: SparkSession,
    source: Source,
    first_day: Day = HALF_YEAR_START,
    last_day: Day = YEAR_END,
) -> DataFrame:
    """Return trailing 7- and 28-day metrics, MTD and QTD revenue, and week-over-week lead change for each day."""
    crm = open_crm(spark, source)
    days = Days.between(first_day, last_day)
    days_with_lookback = days.span(lookback=MAX_QUARTER_DAYS)
    daily = sum_by(
        ["metric_date"],
        days.as_frame(spark),
        count_rows_by_day(crm, "leads", "leads", days_with_lookback),
        daily_opportunities(crm, days_with_lookback),
    )
    days_back = col("days_back")

    def sum_revenue(condition: Column) -> Column:
        return money(total("revenue_won", condition))

    def in_current_period(grain: str) -> Column:
        return days_back <= datediff("metric_date", period_start("metric_date", grain))

    leads_7d = total("leads", days_back < 7)
    leads_prior_7d = total("leads", days_back.between(7, 13))
    leads_28d = total("leads", days_back < 28)
    opps_28d = total("opps_created", days_back < 28)
    return (
        expand_lookback(daily, days, most=MAX_QUARTER_DAYS)
        .groupBy("metric_date")
        .agg(
            leads_7d.alias("leads_7d"),
            leads_28d.alias("leads_28d"),
            opps_28d.alias("opps_28d"),
            sum_revenue(days_back < 28).alias("revenue_28d"),
            sum_revenue(in_current_period("month")).alias("revenue_mtd"),
            sum_revenue(in_current_period("quarter")).alias("revenue_qtd"),
            ratio(opps_28d, leads_28d).alias("conversion_28d"),
            ratio(leads_7d - leads_prior_7d, leads_prior_7d).alias("leads_week_change"),
        )
    )


def _explode_periods() -> Column:
    """Explode each row into one row per ``grain``, with the ``period_start`` for its date."""
    starts = {grain: period_start("metric_date", grain) for grain in GRAINS} | {
        "all": lit(None).cast("date")
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    ]
    return inline(array(*periods))
