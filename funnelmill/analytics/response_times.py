"""Lead response time reports: time to first touch and gaps between touches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, percentile_approx

from funnelmill.functions.sales import UNASSIGNED_REP_ID, or_unknown
from funnelmill.functions.times import MICROS_PER_DAY, MICROS_PER_HOUR, micros_between
from funnelmill.metrics.lead_facts import (
    compute_time_to_first_touch,
    read_valid_touches,
)
from funnelmill.operators.checkpoints import checkpoint
from funnelmill.operators.quantiles import nearest_rank, select_order_statistics
from funnelmill.operators.sequences import Timelines
from funnelmill.operators.skew import skew_join
from funnelmill.sources import Source, open_crm

LONG_GAP_DAYS = 7
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def speed_to_lead(spark: SparkSession, source: Source) -> DataFrame:
    """Return lead counts (total, untouched, touched within 1h and 24h) and exact wait time percentiles per owner.

    Wait time runs until the first touch by any rep. Leads with a null or unknown rep go to the unassigned rep.
    """
    crm = open_crm(spark, source)
    reps = crm.read("reps", "rep_id").withColumn("owner", col("rep_id"))
    with_owner = skew_join(
        compute_time_to_first_touch(crm, "rep_id"),
        reps,
        "rep_id",
        crm.hot_keys("leads", "rep_id"),
    )
    waits = checkpoint(
        with_owner.select(
            coalesce("owner", lit(UNASSIGNED_REP_ID)).alias("rep_id"), "wait"
        )
    )
    wait_micros = col("wait")
    counts = waits.rows.groupBy("rep_id").agg(
        count("*").alias("lead_count"),
        count_if(wait_micros.isNull()).alias("untouched"),
        count_if(wait_micros <= MICROS_PER_HOUR).alias("within_1h"),
        count_if(wait_micros <= MICROS_PER_DAY).alias("within_24h"),
    )
    ranks = {"p50_hours": nearest_rank(50), "p90_hours": nearest_rank(90)}
    return counts.join(
        select_order_statistics(waits, ["rep_id"], "wait", ranks), "rep_id", "left"
    ).withColumns({name: col(name) / MICROS_PER_HOUR for name in ranks})


def approx_first_touch_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate p50, p90 and p99 days to first touch per lead source, since a mean would hide the tail."""
    quantiles = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
    estimates = percentile_approx(
        col("wait") / MICROS_PER_DAY, list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        compute_time_to_first_touch(open_crm(spark, source), "lead_source")
        .where(col("wait").isNotNull())
        .groupBy(or_unknown("lead_source"))
        .agg(
            count("*").alias("touched_leads"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def follow_up_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize gaps between touches and count rep handoffs for each lead with at least two touches.

    Duplicate touches are counted once. Touches with the same timestamp are ordered by rep id.
    """
    crm = open_crm(spark, source)
    order_by = ["activity_ts", "rep_id"]
    touches = Timelines.of(
        read_valid_touches(crm, "rep_id"),
        "lead_id",
        order_by,
        crm.hot_keys("activities", "lead_id"),
    )
    gap_micros = micros_between("previous.activity_ts", "activity_ts")
    return (
        touches.with_previous("previous", *order_by)
        .rows.where(col("previous").isNotNull())
        .groupBy("lead_id")
        .agg(
            (count("*") + 1).alias("touches"),
            (F.max(gap_micros) / MICROS_PER_HOUR).alias("longest_gap_hours"),
            (F.sum(gap_micros) / count("*") / MICROS_PER_HOUR).alias("avg_gap_hours"),
            count_if(gap_micros > LONG_GAP_DAYS * MICROS_PER_DAY).alias("long_gaps"),
            count_if(col("rep_id") != col("previous.rep_id")).alias("handoffs"),
        )
    )
