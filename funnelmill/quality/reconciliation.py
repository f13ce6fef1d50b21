"""Reconciliation of totals between the rep table and the executive funnel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from funnelmill.functions.numbers import money, total
from funnelmill.metrics.credit import daily_opportunities
from funnelmill.operators.skew import skew_join
from funnelmill.sources import Source, open_crm


def exec_rep_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the executive opportunity count with the total across reps for each close date.

    The rep table excludes opportunities without a known lead (``no_lead``) or rep (``no_rep``), and
    overcounts those whose lead has duplicate rows because the join fans out (``extra``):
    ``rep_opps = exec_opps - no_lead - no_rep + extra``.
    """
    crm = open_crm(spark, source)
    reps = crm.read("reps", "rep_id").withColumn("known_rep", lit(True))
    leads = skew_join(
        crm.read("leads", "lead_id", "rep_id"),
        reps,
        "rep_id",
        crm.hot_keys("leads", "rep_id"),
    )
    credits_per_lead = leads.groupBy("lead_id").agg(count("known_rep").alias("credits"))

    opps = col("opps_created")
    credits = col("credits")
    return (
        daily_opportunities(crm, None, "lead_id")
        .join(credits_per_lead, "lead_id", "left")
        .groupBy("metric_date")
        .agg(
            total(opps).alias("exec_opps"),
            total(opps * credits).alias("rep_opps"),
            total(opps, where=credits.isNull()).alias("no_lead"),
            total(opps, where=credits == 0).alias("no_rep"),
            total(opps * (credits - 1), where=credits > 1).alias("extra"),
            money(F.sum("revenue_won")).alias("exec_revenue"),
            money(F.sum(col("revenue_won") * credits)).alias("rep_revenue"),
        )
    )
