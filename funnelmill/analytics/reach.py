"""Approximate distinct counts of leads touched over any date range, using compact stored daily sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
)

from funnelmill.days import Day, Days
from funnelmill.defaults import HALF_YEAR_START, YEAR_END
from funnelmill.functions.numbers import total
from funnelmill.metrics.metric import Metric
from funnelmill.operators.combine import union_by_name
from funnelmill.operators.daily import expand_lookback
from funnelmill.sources import Crm, Source
from funnelmill.warehouse import Table, Target, open_warehouse
from funnelmill.warehouse.table import METRIC_DATE, fields

# 2**14 registers take 8 KB per day and give a standard error of 0.8%.
SKETCH_LG_CONFIG_K = 14
WINDOW_DAYS = (1, 7, 30)

DAILY_TOUCH_SKETCHES = Table(
    "daily_touch_sketches",
    [METRIC_DATE, *fields(touches="bigint", leads="binary")],
    key=["metric_date"],
    day="metric_date",
)


def build_touch_sketches(crm: Crm, days: Days | None) -> DataFrame:
    """Return the activity count and a HyperLogLog sketch of lead ids for each day with activities."""
    return (
        crm.dated("activities", "lead_id", days=days)
        .groupBy("metric_date")
        .agg(
            count("*").alias("touches"),
            hll_sketch_agg("lead_id", SKETCH_LG_CONFIG_K).alias("leads"),
        )
    )


TOUCH_SKETCHES = Metric(DAILY_TOUCH_SKETCHES, build_touch_sketches)


def estimate_reach(sketches: DataFrame, days: Days) -> DataFrame:
    """Return each day's exact touch count and estimated distinct leads for each trailing window."""

    def estimate_distinct_leads(window_days: int) -> Column:
        return hll_sketch_estimate(
            hll_union_agg(when(col("days_back") < window_days, col("leads")))
        )

    return (
        union_by_name(
            expand_lookback(sketches, days, most=max(WINDOW_DAYS) - 1),
            days.as_frame(sketches.sparkSession),
        )
        .groupBy("metric_date")
        .agg(
            total("touches", where=col("days_back") == 0).alias("touches"),
            *[
                estimate_distinct_leads(window_days).alias(f"leads_{window_days}d")
                for window_days in WINDOW_DAYS
            ],
        )
    )


def approx_leads_touched(
    spark: SparkSession,
    source: Source,
    first_day: Day = HALF_YEAR_START,
    last_day: Day = YEAR_END,
    warehouse: Target = None,
) -> DataFrame:
    """Store daily sketches for the date range and use them to estimate leads touched over 1, 7 and 30 days.

    Sketches for lookback days before the range are computed only if they are not already stored.
    """
    days = Days.between(first_day, last_day)
    warehouse = open_warehouse(spark, warehouse)
    required_days = days.span(lookback=max(WINDOW_DAYS) - 1)
    stored_days = Days.found_in(
        warehouse.read(DAILY_TOUCH_SKETCHES, required_days - days)
    )
    TOUCH_SKETCHES.run(spark, source, required_days - stored_days, warehouse)
    return estimate_reach(warehouse.read(DAILY_TOUCH_SKETCHES, required_days), days)
