"""Lead counts per derived funnel stage: the current snapshot and the daily history with stage transitions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from funnelmill.days import Day, Days
from funnelmill.defaults import HALF_YEAR_START, RUN_DATE, YEAR_END
from funnelmill.functions.sales import CONVERTED, ENGAGED, LEAD_STAGES, UNENGAGED
from funnelmill.functions.times import day_of
from funnelmill.metrics.lead_facts import (
    first_touches_of_run,
    build_lead_histories,
    read_lead_opportunities,
    read_valid_touches,
)
from funnelmill.metrics.metric import Metric
from funnelmill.operators.combine import union_by_name, sum_by
from funnelmill.operators.daily import clamp_to_date_range, running_total
from funnelmill.operators.skew import skew_join
from funnelmill.sources import Crm, Source
from funnelmill.warehouse import Field, Table, Target
from funnelmill.warehouse.table import (
    CREATED_AT,
    METRIC_DATE,
    UPDATED_AT,
    measure_fields,
)

LEAD_STAGE_SNAPSHOT_DAILY = Table(
    "lead_stage_snapshot_daily",
    [
        METRIC_DATE,
        Field("lead_stage", "string", required=True),
        *measure_fields("int", "leads_in_stage"),
        UPDATED_AT,
    ],
    key=["metric_date", "lead_stage"],
    day="metric_date",
)

FUNNEL_STAGE_METRICS = Table(
    "funnel_stage_metrics",
    [
        METRIC_DATE,
        Field("stage_name", "string", required=True),
        *measure_fields(
            "int", "leads_in_stage", "moved_forward", "moved_backward", "exited_stage"
        ),
        CREATED_AT,
    ],
    key=["metric_date", "stage_name"],
    day="metric_date",
)


def build_stage_snapshot(
    crm: Crm, days: Days, touches: DataFrame | None = None
) -> DataFrame:
    """Count lead rows per non-empty stage over all history. ``days`` labels the rows but does not filter the input.

    ``touches`` optionally provides each lead's precomputed ``first_touch_at``; later activities do not affect the stage.
    """
    if touches is not None:
        crm = crm.with_tables(
            activities=touches.withColumnRenamed("first_touch_at", "activity_ts")
        )
    stage_counts = (
        build_lead_histories(crm)
        .groupBy("lead_stage")
        .agg(F.sum("lead_rows").alias("leads_in_stage"))
    )
    return stage_counts.select(days.each(), "lead_stage", "leads_in_stage")


def build_stage_history(crm: Crm, days: Days) -> DataFrame:
    """Return the end-of-day count of lead rows and the number of exits for each day and stage.

    A lead enters and exits each stage at most once, so the counts are running totals of a few dated
    deltas per lead. This avoids generating a row per lead and day. First touches and first
    opportunities are irreversible, so no lead moves backward.
    """
    changes = _stage_changes(crm).where(col("day") <= days.last)
    is_exit = (col("change") < 0) & (col("day") >= days.first)
    daily_changes = sum_by(
        ["metric_date", "stage_name"],
        days.span()
        .as_frame(crm.spark)
        .withColumn("stage_name", explode(lit(list(LEAD_STAGES)))),
        changes.select(
            clamp_to_date_range(days, "day"),
            "stage_name",
            "change",
            when(is_exit, -col("change")).alias("moves"),
        ),
    )
    return daily_changes.select(
        "metric_date",
        "stage_name",
        running_total("change", "stage_name").alias("leads_in_stage"),
        col("moves").alias("moved_forward"),
        lit(0).alias("moved_backward"),
        col("moves").alias("exited_stage"),
    ).where(days.hold())


STAGE_SNAPSHOT = Metric(
    LEAD_STAGE_SNAPSHOT_DAILY,
    build_stage_snapshot,
    upserts=True,
    basis=first_touches_of_run,
)
STAGE_HISTORY = Metric(FUNNEL_STAGE_METRICS, build_stage_history)


def lead_stage_snapshot_daily(
    spark: SparkSession,
    source: Source,
    run_date: Day = RUN_DATE,
    warehouse: Target = None,
) -> DataFrame:
    """Count the currently unengaged, engaged and converted leads, and upsert the counts for the run date."""
    return STAGE_SNAPSHOT.run(spark, source, Days([run_date]), warehouse)


def funnel_stage_metrics(
    spark: SparkSession,
    source: Source,
    first_day: Day = HALF_YEAR_START,
    last_day: Day = YEAR_END,
    warehouse: Target = None,
) -> DataFrame:
    """Compute and store the daily lead counts and transitions per stage for a date range."""
    return STAGE_HISTORY.run(
        spark, source, Days.between(first_day, last_day), warehouse
    )


def _stage_changes(crm: Crm) -> DataFrame:
    """Return each lead row's stage entries (+1) and exits (-1) as ``stage_name``, ``day`` and ``change``."""
    milestones = (
        union_by_name(
            read_valid_touches(crm), read_lead_opportunities(crm, "close_date")
        )
        .groupBy("lead_id")
        .agg(
            day_of(F.min("activity_ts")).alias("touched"),
            day_of(F.min("close_date")).alias("first_opp"),
        )
    )
    created_date = col("metric_date")
    engaged_date = _greatest_if_both_present(created_date, col("touched"))
    converted_date = _greatest_if_both_present(engaged_date, col("first_opp"))
    intervals = [
        (UNENGAGED, created_date, engaged_date),
        (ENGAGED, engaged_date, converted_date),
        (CONVERTED, converted_date, lit(None)),
    ]
    interval_array = array(
        *[
            struct(
                lit(stage).alias("stage_name"),
                entry_date.alias("entered"),
                exit_date.cast("date").alias("left"),
            )
            for stage, entry_date, exit_date in intervals
        ]
    )
    entry_exit_deltas = array(
        struct(col("entered").alias("day"), lit(1).alias("change")),
        struct(col("left").alias("day"), lit(-1).alias("change")),
    )
    return (
        skew_join(
            crm.dated("leads", "lead_id"),
            milestones,
            "lead_id",
            crm.hot_keys("leads", "lead_id"),
        )
        .select(inline(interval_array))
        # A stage entered and exited on the same day never appears in an end-of-day count.
        .where(~col("entered").eqNullSafe(col("left")))
        .select("stage_name", inline(entry_exit_deltas))
    )


def _greatest_if_both_present(left: Column, right: Column) -> Column:
    return when(left.isNotNull() & right.isNotNull(), greatest(left, right))
