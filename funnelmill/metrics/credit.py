"""Opportunity attribution. Opportunities have no owner column, so they inherit the owner of their lead."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from funnelmill.days import Days
from funnelmill.functions.numbers import total
from funnelmill.functions.sales import (
    UNASSIGNED_REP_ID,
    UNASSIGNED_REP_NAME,
    is_lost,
    is_won,
    won_amount,
)
from funnelmill.operators.combine import sum_by
from funnelmill.operators.skew import (
    repartition_unless_skewed,
    skew_join,
    drop_null_key,
)
from funnelmill.session import materialize
from funnelmill.sources import Crm

REP_DAY_KEY = ["metric_date", "rep_id"]
OPPORTUNITY_MEASURES = (
    "opps_created",
    "opps_won",
    "opps_lost",
    "pipeline_created",
    "revenue_won",
)


def opportunity_measures() -> list[Column]:
    """Return the aggregate expressions over opportunities, aliased as in ``OPPORTUNITY_MEASURES``."""
    return [
        count("*").alias("opps_created"),
        count_if(is_won()).alias("opps_won"),
        count_if(is_lost()).alias("opps_lost"),
        total("amount").alias("pipeline_created"),
        total(won_amount()).alias("revenue_won"),
    ]


def daily_opportunities(crm: Crm, days: Days | None, *keys: str) -> DataFrame:
    """Aggregate the opportunity measures by close date and any additional ``keys``."""
    deals = crm.dated("opportunities", *keys, "amount", "stage_name", days=days)
    return deals.groupBy("metric_date", *keys).agg(*opportunity_measures())


def attribute_deals(
    lead_columns: Sequence[str], crm: Crm, deals: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Replace ``lead_id`` with ``lead_columns`` in deals that are pre-aggregated to a few rows per lead.

    A deal counts once per matching lead row, or once with null lead columns if it is unmatched. Duplicate
    lead rows multiply the measures instead of fanning out the join. The caller must still sum the result.
    """
    deals = materialize(deals)
    leads = crm.read("leads", "lead_id", *lead_columns).where(
        col("lead_id").isNotNull()
    )
    hot_keys = drop_null_key(crm.hot_keys("leads", "lead_id"))
    lead_counts = (
        repartition_unless_skewed(leads, "lead_id", hot_keys)
        .groupBy("lead_id", *lead_columns)
        .agg(count("*").alias("copies"))
    )
    # If the deals' lead ids can be broadcast, Spark pushes this semi join down to the scan
    # and shuffles only the matching leads.
    lead_counts = lead_counts.join(deals, "lead_id", "left_semi")
    return (
        skew_join(lead_counts, deals, "lead_id", hot_keys, "right")
        .withColumns(
            {name: col(name) * coalesce("copies", lit(1)) for name in measures}
        )
        .drop("lead_id", "copies")
    )


def attribute_opportunities(
    crm: Crm, days: Days | None, *lead_columns: str
) -> DataFrame:
    """Attribute the opportunity measures per close date to ``lead_columns``. The caller must still sum the result."""
    return attribute_deals(
        lead_columns,
        crm,
        daily_opportunities(crm, days, "lead_id"),
        OPPORTUNITY_MEASURES,
    )


def credits_by_source_and_rep(crm: Crm, days: Days) -> DataFrame:
    """Sum attributed opportunities by day, rep and source, for rolling up into the per-source and per-rep tables."""
    return sum_by(
        [*REP_DAY_KEY, "lead_source"],
        attribute_opportunities(crm, days, "rep_id", "lead_source"),
    )


def assign_reps(df: DataFrame, crm: Crm) -> DataFrame:
    """Add ``rep_name``, and map null or unknown reps to the unassigned rep.

    ``df`` should be pre-aggregated to a few rows per rep, and summed again afterwards.
    """
    reps = crm.read("reps", "rep_id", "rep_name").where(
        col("rep_id") != UNASSIGNED_REP_ID
    )
    is_known_rep = col("_known").isNotNull()
    return (
        df.join(reps.withColumn("_known", lit(True)), "rep_id", "left")
        .withColumns(
            {
                "rep_id": when(is_known_rep, col("rep_id")).otherwise(
                    UNASSIGNED_REP_ID
                ),
                "rep_name": when(is_known_rep, col("rep_name")).otherwise(
                    UNASSIGNED_REP_NAME
                ),
            }
        )
        .drop("_known")
    )
