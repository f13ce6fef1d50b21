"""The executive funnel: one row per day with volume, outcomes, revenue, conversion and velocity."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, posexplode, row_number, when

from funnelmill.days import Day, Days
from funnelmill.defaults import QUARTER_START, RUN_DATE
from funnelmill.functions.numbers import WIDE_INTEGER_TYPE, exact_ratio, one_if
from funnelmill.functions.times import MICROS_PER_DAY, day_of, epoch_micros
from funnelmill.metrics.credit import OPPORTUNITY_MEASURES, opportunity_measures
from funnelmill.metrics.lead_facts import get_first_touches, first_touches_of_run
from funnelmill.metrics.metric import Metric
from funnelmill.operators.combine import union_by_name, sum_by
from funnelmill.operators.skew import repartition_unless_skewed
from funnelmill.sources import Crm, Source
from funnelmill.warehouse import Field, Table, Target
from funnelmill.warehouse.table import METRIC_DATE, UPDATED_AT, measure_fields

EXEC_FUNNEL_DAILY = Table(
    "exec_funnel_daily",
    [
        METRIC_DATE,
        *measure_fields(
            "int",
            "leads_created",
            "leads_engaged",
            "opps_created",
            "opps_won",
            "opps_lost",
        ),
        *measure_fields("decimal(14,2)", "pipeline_created", "revenue_won"),
        Field("lead_to_opp_conv_pct", "decimal(9,4)"),
        Field("avg_days_to_first_touch", "decimal(12,4)"),
        Field("avg_days_lead_to_opp", "decimal(12,4)"),
        UPDATED_AT,
    ],
    key=["metric_date"],
    day="metric_date",
)


def build_exec_funnel(
    crm: Crm, days: Days, touches: DataFrame | None = None
) -> DataFrame:
    """Return one row of funnel metrics per day, including days with no activity.

    A lead counts as engaged on the day of its first-ever touch. ``lead_to_opp_conv_pct`` is the ratio
    of the day's opportunities to its new leads, not a percentage. Both averages can be negative, because
    the CRM contains touches and deals that predate their lead.

    ``touches`` optionally supplies a precomputed ``first_touch_at`` per lead.
    """
    touches = get_first_touches(crm) if touches is None else touches
    lead_days = _with_lead_totals(
        _aggregate_by_lead_day(crm, days).join(touches, "lead_id", "left")
    )
    daily_totals = sum_by(
        ["metric_date"], days.as_frame(crm.spark), _daily_contributions(lead_days, days)
    )
    return daily_totals.select(
        "metric_date",
        "leads_created",
        "leads_engaged",
        *OPPORTUNITY_MEASURES,
        exact_ratio("opps_created", "leads_created").alias("lead_to_opp_conv_pct"),
        _mean_days("micros_to_touch", "touched_leads").alias("avg_days_to_first_touch"),
        _mean_days("micros_to_opp", "lead_opp_pairs").alias("avg_days_lead_to_opp"),
    )


EXEC_FUNNEL = Metric(
    EXEC_FUNNEL_DAILY, build_exec_funnel, upserts=True, basis=first_touches_of_run
)


def exec_funnel_daily(
    spark: SparkSession,
    source: Source,
    run_date: Day = RUN_DATE,
    warehouse: Target = None,
) -> DataFrame:
    """Compute one day's executive funnel and upsert it."""
    return EXEC_FUNNEL.run(spark, source, Days([run_date]), warehouse)


def exec_funnel_backfill(
    spark: SparkSession,
    source: Source,
    first_day: Day = QUARTER_START,
    last_day: Day = RUN_DATE,
    warehouse: Target = None,
) -> DataFrame:
    """Compute and upsert the executive funnel for a date range in one pass; results match individual daily runs."""
    return EXEC_FUNNEL.run(spark, source, Days.between(first_day, last_day), warehouse)


def _aggregate_by_lead_day(crm: Crm, days: Days) -> DataFrame:
    """Aggregate leads and deals to one row per lead id, table and day.

    Lead rows outside ``days`` collapse into one row per id with a null date. The number of days
    then bounds the rows per id, even for hot keys.
    """
    hot_keys = crm.hot_keys("leads", "lead_id")
    leads = (
        repartition_unless_skewed(
            crm.read("leads", "lead_id", "created_at"), "lead_id", hot_keys
        )
        .groupBy(
            "lead_id",
            when(days.hold("created_at"), day_of("created_at")).alias("metric_date"),
        )
        .agg(
            count("created_at").alias("leads_created"),
            F.sum(_to_micros("created_at")).alias("created_micros"),
        )
    )
    deals = (
        crm.dated(
            "opportunities", "lead_id", "close_date", "amount", "stage_name", days=days
        )
        .groupBy("lead_id", "metric_date")
        .agg(
            *opportunity_measures(),
            F.sum(_to_micros("close_date")).alias("close_micros"),
        )
    )
    return union_by_name(leads, repartition_unless_skewed(deals, "lead_id", hot_keys))


def _with_lead_totals(lead_days: DataFrame) -> DataFrame:
    """Add per-id totals over lead rows with a ``created_at``, and set ``engaged_on`` on one row per known lead id."""
    is_lead = col("leads_created").isNotNull()
    leads_first_window = Window.partitionBy("lead_id").orderBy(~is_lead)
    unbounded_window = leads_first_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return lead_days.withColumns(
        {
            "all_rows": F.sum("leads_created").over(unbounded_window),
            "all_created_micros": F.sum("created_micros").over(unbounded_window),
            "engaged_on": when(
                is_lead & (row_number().over(leads_first_window) == 1),
                day_of("first_touch_at"),
            ),
        }
    )


def _daily_contributions(lead_days: DataFrame, days: Days) -> DataFrame:
    """Return each row's contribution to its metric date and to its lead's engagement date.

    Avoids a many-to-many join between deals and leads: for an id with m deals and n lead rows, the m * n
    time differences sum to n * sum(close times) - m * sum(creation times).
    """
    lead_count = col("leads_created")
    total_lead_rows = col("all_rows")
    deal_count = when(col("lead_id").isNotNull(), col("opps_created"))
    metric_date_measures = {
        **{name: col(name) for name in ("leads_created", *OPPORTUNITY_MEASURES)},
        "touched_leads": when(col("first_touch_at").isNotNull(), lead_count),
        "micros_to_touch": _to_micros("first_touch_at") * lead_count
        - col("created_micros"),
        "lead_opp_pairs": deal_count * total_lead_rows,
        "micros_to_opp": col("close_micros") * total_lead_rows
        - col("all_created_micros") * deal_count,
    }
    is_metric_date = col("use") == 0
    return (
        lead_days.select(
            "*", posexplode(array("metric_date", "engaged_on")).alias("use", "day")
        )
        .where(days.hold("day"))
        .select(
            col("day").alias("metric_date"),
            one_if(~is_metric_date).alias("leads_engaged"),
            *[
                when(is_metric_date, measure).alias(name)
                for name, measure in metric_date_measures.items()
            ],
        )
    )


def _to_micros(time_column: str) -> Column:
    """Convert to epoch microseconds, in a type wide enough to sum without overflow or rounding."""
    return epoch_micros(time_column).cast(WIDE_INTEGER_TYPE)


def _mean_days(micros_column: str, count_column: str) -> Column:
    return exact_ratio(
        micros_column, col(count_column).cast(WIDE_INTEGER_TYPE) * MICROS_PER_DAY
    )
