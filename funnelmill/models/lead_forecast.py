"""Forecast of daily new leads per source for the coming weeks."""

from datetime import timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit

from funnelmill.days import Day, Days
from funnelmill.defaults import HALF_YEAR_START
from funnelmill.errors import InvalidParameter
from funnelmill.functions.sales import or_unknown
from funnelmill.operators.combine import sum_by
from funnelmill.session import materialize
from funnelmill.sources import Source, open_crm

# Half-life of the exponential decay used to compute each source's share of the leads.
SHARE_HALF_LIFE_DAYS = 90
# Residuals are clipped to this many robust standard deviations.
OUTLIER_THRESHOLD = 2.0
FIT_ITERATIONS = 30
MIN_HISTORY_DAYS = 14


def daily_leads_forecast(
    spark: SparkSession,
    source: Source,
    history_start: Day = HALF_YEAR_START,
    history_end: Day = "2025-12-03",
    horizon: int = 28,
) -> DataFrame:
    """Forecast new leads per source for the ``horizon`` days after the history, alongside the actual counts.

    Most sources have too few leads to model individually, so weekly seasonality and trend are fitted
    on the total, which is then allocated by each source's recency-weighted share. Raises
    ``InvalidParameter`` if the history is shorter than two weeks.
    """
    history = Days.between(history_start, history_end)
    if len(history) < MIN_HISTORY_DAYS:
        raise InvalidParameter(
            f"a forecast needs {MIN_HISTORY_DAYS} days of history, not {len(history)}"
        )
    forecast_days = Days.between(
        history.last + timedelta(days=1), history.last + timedelta(days=horizon)
    )
    leads = open_crm(spark, source).dated(
        "leads", "lead_source", days=Days.between(history.first, forecast_days.last)
    )
    counts = materialize(
        leads.groupBy("metric_date", or_unknown("lead_source")).count()
    )
    history_counts = counts.where(history.hold())

    totals_by_day = dict(history_counts.groupBy("metric_date").sum("count").collect())
    totals = np.array([totals_by_day.get(day, 0) for day in history], dtype="float64")
    decay = 0.5 ** (1 / SHARE_HALF_LIFE_DAYS)
    total_weight = totals @ decay ** np.arange(len(history))[::-1]
    forecast_per_weight = lit(
        (forecast_daily_counts(totals, horizon) / (total_weight or 1.0)).tolist()
    )

    weight = F.sum(
        col("count") * F.pow(decay, datediff(lit(history.last), "metric_date"))
    )
    source_weights = history_counts.groupBy("lead_source").agg(
        weight.alias("weight"), count("*").alias("days_seen")
    )
    actuals = counts.where(forecast_days.hold()).withColumnRenamed(
        "count", "actual_leads"
    )
    forecast = (
        col("weight")
        * forecast_per_weight[datediff("metric_date", lit(forecast_days.first))]
    )
    return (
        sum_by(
            ["metric_date", "lead_source"],
            source_weights.select("*", forecast_days.each()),
            actuals,
        )
        .where(col("days_seen") > 0)
        .select(
            "metric_date",
            "lead_source",
            "actual_leads",
            forecast.alias("forecast_leads"),
        )
    )


def forecast_daily_counts(counts: np.ndarray, horizon: int) -> np.ndarray:
    """Forecast daily counts using a linear trend with multiplicative day-of-week seasonality.

    Trend and seasonality are fitted alternately. Residuals are clipped between iterations so that
    outliers such as campaign days and outages distort neither component.
    """
    if not counts.any():
        return np.zeros(horizon)
    day_index = np.arange(len(counts) + horizon)
    is_observed = day_index < len(counts)
    weekday = day_index % 7
    clipped_counts = counts
    trend = np.ones(len(day_index))
    for _ in range(FIT_ITERATIONS):
        seasonality = (
            np.bincount(weekday[is_observed], clipped_counts)
            / np.bincount(weekday[is_observed], trend[is_observed])
        )[weekday]
        design_matrix = np.column_stack([seasonality, seasonality * day_index])
        intercept, slope = np.linalg.lstsq(design_matrix[is_observed], clipped_counts)[
            0
        ]
        trend = np.maximum(intercept + slope * day_index, 1e-9)
        fitted = seasonality * trend
        noise_scale = np.sqrt(fitted[is_observed] + 1)
        residuals = (counts - fitted[is_observed]) / noise_scale
        clip_limit = OUTLIER_THRESHOLD * max(1.0, 1.48 * np.median(np.abs(residuals)))
        clipped_counts = fitted[is_observed] + noise_scale * residuals.clip(
            -clip_limit, clip_limit
        )
    return fitted[~is_observed]
