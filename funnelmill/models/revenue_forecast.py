"""Forecast of next quarter's won revenue from currently open deals."""

from collections import Counter
from datetime import date, timedelta
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    datediff,
    from_json,
    get,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    when,
)

from funnelmill.days import Day, as_day
from funnelmill.defaults import YEAR_END
from funnelmill.functions.numbers import money, or_zero, ratio, total
from funnelmill.functions.sales import UNASSIGNED_REP_NAME, is_lost, is_won
from funnelmill.functions.times import day_of, period_start
from funnelmill.ingest.versions import current_opportunities
from funnelmill.models.classifier import Classifier
from funnelmill.models.features import AMOUNT_FEATURES, TOUCH_COUNTS, touch_events
from funnelmill.models.win_score import OPEN, WON, outcome, with_lead_features
from funnelmill.operators.combine import sum_by
from funnelmill.session import materialize
from funnelmill.sources import Crm, Source, open_crm
from funnelmill.warehouse import Target, open_warehouse

GRACE_DAYS = 30
RANGE_COVERAGE = 0.8

CLOSING_MODEL = Classifier(
    "closing_model",
    numbers=(*TOUCH_COUNTS, *AMOUNT_FEATURES),
    categories=("lead_source",),
)


def open_revenue_forecast(
    spark: SparkSession,
    source: Source,
    as_of: Day = YEAR_END,
    warehouse: Target = None,
    grace_days: int = GRACE_DAYS,
) -> DataFrame:
    """Forecast each team's revenue for the next calendar quarter from the deals open on ``as_of``.

    Each deal is weighted by its probability of closing in that quarter, based on historical close
    date slippage, times its win probability once closed. Only rows loaded by ``as_of`` are used, so
    past forecasts are reproducible. ``low_revenue`` and ``high_revenue`` bound a central 80%
    prediction interval, assuming independent deals. Open deals without a close date are counted but
    contribute no forecast revenue.

    Slippage is estimated from deals whose original close date is at least ``grace_days`` before
    ``as_of``. Any of those that are still open are treated as never closing.
    """
    as_of = as_day(as_of)
    warehouse = open_warehouse(spark, warehouse)
    crm = open_crm(spark, source).loaded_before(as_of + timedelta(days=1))
    hot_keys = crm.hot_keys("activities", "lead_id")
    deals = materialize(
        with_lead_features(
            crm, materialize(_get_current_deals(crm)), touch_events(crm), hot_keys
        )
    )
    is_open = col("outcome") == OPEN
    CLOSING_MODEL.train(
        deals.where(~is_open).withColumn("label", col("outcome") == WON), warehouse
    )

    quarter_start = add_months(period_start(lit(as_of), "quarter"), 3)
    matured_deals = deals.where(col("promised") <= as_of - timedelta(days=grace_days))
    probability = col("win_chance") * _close_probability(
        matured_deals, as_of, quarter_start, add_months(quarter_start, 3)
    )
    amount = or_zero("amount").cast("double")
    rep_totals = (
        CLOSING_MODEL.predict(deals.where(is_open), warehouse, "win_chance")
        .groupBy("rep_id")
        .agg(
            count("*").alias("open_deals"),
            total("amount").alias("open_amount"),
            total(probability).alias("expected_wins"),
            total(probability * amount).alias("expected"),
            total(probability * (1 - probability) * amount * amount).alias("variance"),
            total(amount, where=(amount < 0) & (probability > 0)).alias("worst"),
            total(amount, where=(amount > 0) & (probability > 0)).alias("best"),
        )
    )
    totals_with_team = rep_totals.join(
        crm.read("reps", "rep_id", "team"), "rep_id", "left"
    ).drop("rep_id")
    margin = sqrt("variance") * NormalDist().inv_cdf((1 + RANGE_COVERAGE) / 2)
    return sum_by(
        ["team"], totals_with_team.fillna(UNASSIGNED_REP_NAME, ["team"])
    ).select(
        quarter_start.alias("quarter_start"),
        "team",
        "open_deals",
        money("open_amount").alias("open_amount"),
        "expected_wins",
        money("expected").alias("forecast_revenue"),
        money(greatest(col("expected") - margin, "worst")).alias("low_revenue"),
        money(least(col("expected") + margin, "best")).alias("high_revenue"),
    )


def _get_current_deals(crm: Crm) -> DataFrame:
    """Return each deal's latest version, with its current (``metric_date``) and original (``promised``) close dates."""
    original_close_dates = (
        crm.dated("opportunities", "opp_id", "loaded_at")
        .groupBy("opp_id")
        .agg(F.min(struct("loaded_at", "metric_date"))["metric_date"].alias("promised"))
    )
    return (
        current_opportunities(crm)
        .join(original_close_dates, "opp_id", "left")
        .withColumn("metric_date", day_of("close_date"))
        .select(
            "lead_id", "amount", "promised", "metric_date", outcome(is_won(), is_lost())
        )
    )


def _close_probability(
    matured_deals: DataFrame, as_of: date, start: Column, end: Column
) -> Column:
    """Return the probability that a deal still open on ``as_of`` closes (won or lost) in ``[start, end)``."""
    slip_days = when(
        col("outcome") != OPEN,
        datediff(coalesce("metric_date", "promised"), "promised"),
    )
    # The date range bounds the collected rows. A pseudocount at zero slip assumes on-time closes if there is no history.
    slip_counts = Counter(
        dict(matured_deals.groupBy(slip_days).count().collect())
    ) + Counter([0])
    never_closed_count = slip_counts.pop(None, 0)
    min_slip = min(slip_counts)
    histogram = np.array(
        [
            *[slip_counts[days] for days in range(min_slip, max(slip_counts) + 1)],
            never_closed_count,
        ]
    )
    survival_counts = from_json(
        lit(str(histogram[::-1].cumsum()[::-1].tolist())), "array<double>"
    )

    def get_survival_count(day: Column) -> Column:
        index = datediff(day, "metric_date") - min_slip
        return coalesce(
            get(survival_counts, greatest(index, lit(0))), lit(never_closed_count)
        )

    probability = ratio(
        get_survival_count(start) - get_survival_count(end),
        get_survival_count(lit(as_of + timedelta(days=1))),
    )
    return when(col("metric_date").isNotNull(), or_zero(probability)).otherwise(0.0)
