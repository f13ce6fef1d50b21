"""Restatement of previously reported figures to account for late-arriving data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline, lit, struct

from funnelmill.days import Day, as_day
from funnelmill.defaults import TODAY
from funnelmill.functions.numbers import MONEY_TOTAL_TYPE, money
from funnelmill.functions.times import day_of
from funnelmill.metrics.credit import daily_opportunities
from funnelmill.metrics.lead_facts import get_known_first_touches
from funnelmill.metrics.volumes import count_rows_by_day
from funnelmill.operators.combine import sum_by
from funnelmill.session import materialize
from funnelmill.sources import Crm, Source, open_crm
from funnelmill.warehouse import Table, Target, Warehouse, open_warehouse
from funnelmill.warehouse.table import METRIC_DATE, UPDATED_AT, measure_fields

COUNT_COLUMNS = ("leads_created", "leads_engaged", "opps_created")
FIGURE_COLUMNS = (*COUNT_COLUMNS, "revenue_won")

REPORTED_FIGURES = Table(
    "reported_funnel_figures",
    [
        METRIC_DATE,
        *measure_fields("bigint", *COUNT_COLUMNS),
        *measure_fields(MONEY_TOTAL_TYPE, "revenue_won"),
        UPDATED_AT,
    ],
    key=["metric_date"],
    day="metric_date",
)


def funnel_figures(crm: Crm, cutoff_date: Day) -> DataFrame:
    """Compute the four funnel KPIs for each day before ``cutoff_date`` that has source rows for any of them."""
    first_touches_by_day = get_known_first_touches(crm).groupBy(
        day_of("first_touch_at").alias("metric_date")
    )
    figures_df = sum_by(
        ["metric_date"],
        count_rows_by_day(crm, "leads", "leads_created", None),
        first_touches_by_day.agg(count("*").alias("leads_engaged")),
        daily_opportunities(crm, None),
    )
    return figures_df.where(col("metric_date") < as_day(cutoff_date)).select(
        "metric_date", *FIGURE_COLUMNS
    )


def restate(crm: Crm, warehouse: Warehouse, cutoff_date: Day) -> DataFrame:
    """Upsert the days whose stored figures are stale and return one row per changed figure.

    Late-arriving rows can affect days other than their own: an earlier touch changes the date on which
    its lead counts as engaged. Stored and current figures are therefore compared for all days.
    """
    with warehouse.transaction() as transaction:
        stored_df = transaction.read(REPORTED_FIGURES).where(
            col("metric_date") < as_day(cutoff_date)
        )
        old_names = [f"old_{name}" for name in FIGURE_COLUMNS]
        old_df = stored_df.select("metric_date", *FIGURE_COLUMNS).toDF(
            "metric_date", *old_names
        )
        comparison_df = sum_by(
            ["metric_date"], funnel_figures(crm, cutoff_date), old_df
        )
        changed_df = materialize(
            comparison_df.where(
                array(*map(money, FIGURE_COLUMNS)) != array(*map(money, old_names))
            )
        )
        transaction.upsert(REPORTED_FIGURES, changed_df.drop(*old_names))

    change_structs = [
        struct(
            lit(name).alias("metric_name"),
            money(old_name).alias("old_value"),
            money(name).alias("new_value"),
        )
        for name, old_name in zip(FIGURE_COLUMNS, old_names)
    ]
    return changed_df.select("metric_date", inline(array(*change_structs))).where(
        col("old_value") != col("new_value")
    )


def late_rows_restatement(
    spark: SparkSession,
    source: Source,
    reported_on: Day = TODAY,
    warehouse: Target = None,
) -> DataFrame:
    """Return the figures that have changed since ``reported_on`` and rewrite only the affected days.

    If the reported figures table does not exist, it is first seeded from the rows loaded before that date.
    """
    reported_on = as_day(reported_on)
    crm = open_crm(spark, source)
    warehouse = open_warehouse(spark, warehouse)
    with warehouse.transaction() as transaction:
        if not transaction.has(REPORTED_FIGURES):
            transaction.overwrite(
                REPORTED_FIGURES,
                funnel_figures(crm.loaded_before(reported_on), reported_on),
            )
    return restate(crm, warehouse, reported_on)
