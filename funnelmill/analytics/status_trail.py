"""Lead status history analytics: daily transitions, time in each status and conversion probability."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count_distinct,
    inline,
    lit,
    nullif,
    struct,
    when,
)

from funnelmill.days import Day, Days
from funnelmill.defaults import HALF_YEAR_START, YEAR_END
from funnelmill.functions.numbers import ratio, total
from funnelmill.functions.sales import or_unknown
from funnelmill.functions.times import MICROS_PER_DAY, day_of, micros_between
from funnelmill.operators.checkpoints import checkpoint
from funnelmill.operators.combine import sum_by
from funnelmill.operators.daily import (
    clamp_to_date_range,
    fill_missing_days,
    running_total,
)
from funnelmill.operators.markov import compute_hitting_probabilities
from funnelmill.operators.quantiles import (
    nearest_rank,
    upper_median,
    select_order_statistics,
)
from funnelmill.operators.sequences import Timelines
from funnelmill.sources import Crm, Source, open_crm

# The CRM statuses that have a rank, from lowest to highest.
RANKED_STATUSES = ("New", "Contacted", "Qualified", "Converted")
GOAL_STATUS = RANKED_STATUSES[-1]


def status_history(crm: Crm) -> Timelines:
    """Each lead's timed changes of ``status``, once each. Those at one instant keep the order of their ids."""
    order_cols = ["changed_at", "change_id"]
    changes = crm.read("lead_status_changes").dropna(subset=["lead_id", "changed_at"])
    changes = changes.select(
        "lead_id", *order_cols, or_unknown("new_status").alias("status")
    )
    return Timelines.of(
        changes, "lead_id", order_cols, crm.hot_keys("lead_status_changes", "lead_id")
    )


def status_entries(history: Timelines) -> Timelines:
    """Keep only the changes whose status differs from the previous row, which is added as ``before``."""
    return history.with_previous("before", "status").where(
        ~col("status").eqNullSafe(col("before.status"))
    )


def lead_status_movement(
    spark: SparkSession,
    source: Source,
    first_day: Day = HALF_YEAR_START,
    last_day: Day = YEAR_END,
) -> DataFrame:
    """Return the end-of-day lead count, entries and exits for each day and status.

    An exit counts as forward or backward only when both statuses are ranked.
    """
    days = Days.between(first_day, last_day)
    entries = status_entries(status_history(open_crm(spark, source))).rows
    transitions = entries.groupBy(
        day_of("changed_at").alias("day"), _from_status(), "status"
    ).count()
    entry_and_exit = array(
        struct(col("status"), lit(True).alias("is_entry")),
        struct(col("from_status").alias("status"), lit(False).alias("is_entry")),
    )
    count = col("count")
    is_entry = col("is_entry")
    rank_delta = col("climb")
    is_exit = ~is_entry & days.hold("day")
    daily = (
        transitions.select(
            "day",
            count,
            (_rank("status") - _rank("from_status")).alias("climb"),
            inline(entry_and_exit),
        )
        .where(col("status").isNotNull())
        .groupBy(clamp_to_date_range(days, "day"), "status")
        .agg(
            total(
                when(is_entry, count).otherwise(-count), where=col("day") <= days.last
            ).alias("leads_in_stage"),
            total(count, where=is_entry & days.hold("day")).alias("entered"),
            total(count, where=is_exit).alias("exited_stage"),
            total(count, where=is_exit & (rank_delta > 0)).alias("moved_forward"),
            total(count, where=is_exit & (rank_delta < 0)).alias("moved_backward"),
        )
    )
    return fill_missing_days(daily, ["status"], days).withColumn(
        "leads_in_stage", running_total("leads_in_stage", "status")
    )


def status_dwell_time(spark: SparkSession, source: Source) -> DataFrame:
    """Return the frequency of each status transition and the mean and exact median dwell time before it."""
    entries = (
        status_entries(status_history(open_crm(spark, source)))
        .with_previous("last_entry", "changed_at")
        .rows
    )
    dwell_micros = micros_between("last_entry.changed_at", "changed_at").alias("stay")
    transitions = checkpoint(
        entries.select(
            "lead_id", _from_status(), col("status").alias("to_status"), dwell_micros
        ).dropna()
    )
    group_cols = ["from_status", "to_status"]
    summary = transitions.rows.groupBy(*group_cols).agg(
        F.count("*").alias("moves"),
        count_distinct("lead_id").alias("lead_count"),
        (avg("stay") / MICROS_PER_DAY).alias("avg_days"),
    )
    median_bounds = select_order_statistics(
        transitions,
        group_cols,
        "stay",
        {"lower": nearest_rank(50), "upper": upper_median},
    )
    return summary.join(median_bounds, group_cols).select(
        *group_cols,
        "moves",
        "lead_count",
        ratio("moves", F.sum("moves").over(Window.partitionBy("from_status"))).alias(
            "move_share"
        ),
        "avg_days",
        ((col("lower") + col("upper")) / (2 * MICROS_PER_DAY)).alias("median_days"),
    )


def status_conversion_probability(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the probability that a lead in each status eventually converts.

    Models the transitions of all leads as a Markov chain, including cycles. Changes after a lead's
    first conversion are excluded.
    """
    history = status_history(open_crm(spark, source)).until_first(
        col("status") == GOAL_STATUS
    )
    transitions = status_entries(history).rows.groupBy(_from_status(), "status").count()

    def transition_struct(state: str, next_state: Column, count: Column) -> Column:
        return struct(
            col(state).alias("state"),
            next_state.alias("next_state"),
            count.alias("count"),
        )

    # Visits with no outgoing transition get a null next state. Their count per status is entries minus exits.
    count = col("count")
    null_state = lit(None).cast("string")
    count_deltas = array(
        transition_struct("from_status", col("status"), count),
        transition_struct("status", null_state, count),
        transition_struct("from_status", null_state, -count),
    )
    transition_counts = sum_by(
        ["state", "next_state"], transitions.select(inline(count_deltas))
    )
    probabilities = compute_hitting_probabilities(
        transition_counts.where(col("state").isNotNull() & (count > 0)), GOAL_STATUS
    )
    return probabilities.toDF("status", "visits", "conversion_chance")


def _from_status() -> Column:
    return col("before.status").alias("from_status")


def _rank(status_col: str) -> Column:
    return nullif(array_position(lit(list(RANKED_STATUSES)), col(status_col)), lit(0))
