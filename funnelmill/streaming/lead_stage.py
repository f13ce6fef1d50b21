"""Derive each lead's stage from three streams whose rows may arrive in any order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit

from funnelmill.functions.sales import lead_stage
from funnelmill.operators.combine import union_by_name
from funnelmill.sources import Source
from funnelmill.streaming.job import DEFAULT_DELIVERIES, StreamJob
from funnelmill.warehouse import Table, Target, Transaction
from funnelmill.warehouse.table import LEAD_ID, fields

LIVE_LEAD_STAGE = Table(
    "live_lead_stage",
    [
        LEAD_ID,
        *fields(first_touch_at="timestamp_ntz", has_opp="boolean", lead_stage="string"),
    ],
    key=["lead_id"],
    check_key=False,
)


def lead_stages(
    leads: DataFrame, activities: DataFrame, opportunities: DataFrame
) -> DataFrame:
    """Compute each lead's first touch and stage.

    The state is three small values per lead ID. No watermark is set, so late rows are never dropped.
    """
    events = union_by_name(
        leads.withColumn("is_lead", lit(True)),
        activities,
        opportunities.withColumn("is_opportunity", lit(True)),
    )
    return (
        events.where(col("lead_id").isNotNull())
        .groupBy("lead_id")
        .agg(
            bool_or("is_lead").alias("is_known"),
            F.min("activity_ts").alias("first_touch_at"),
            bool_or("is_opportunity").isNotNull().alias("has_opp"),
        )
        .where("is_known")
        .withColumn(
            "lead_stage", lead_stage(col("first_touch_at").isNotNull(), col("has_opp"))
        )
        .drop("is_known")
    )


def _write_batch(transaction: Transaction, changed_leads: DataFrame) -> None:
    transaction.upsert(LIVE_LEAD_STAGE, changed_leads)


LEAD_STAGE_STREAM = StreamJob(
    LIVE_LEAD_STAGE,
    {
        "leads": ("lead_id",),
        "activities": ("lead_id", "activity_ts"),
        "opportunities": ("lead_id",),
    },
    lead_stages,
    _write_batch,
    output_mode="update",
)


def stream_lead_stage(
    spark: SparkSession,
    source: Source,
    deliveries: int = DEFAULT_DELIVERIES,
    warehouse: Target = None,
) -> DataFrame:
    """Stream leads, activities and opportunities into each lead's first touch and stage.

    Touches and opportunities that arrive before their lead are counted once the lead arrives.
    """
    return LEAD_STAGE_STREAM.replay(spark, source, deliveries, warehouse)
