"""Facts per lead id. Events are aggregated before being joined to leads, so a hot key contributes only one row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from funnelmill.days import Days
from funnelmill.functions.sales import is_won, lead_stage
from funnelmill.functions.times import micros_between
from funnelmill.operators.combine import union_by_name
from funnelmill.operators.skew import skew_join
from funnelmill.sources import Crm


def read_valid_touches(crm: Crm, *columns: str) -> DataFrame:
    """Read the activities that count as touches: those with a non-null lead id and timestamp."""
    return crm.read("activities", "lead_id", "activity_ts", *columns).where(
        col("lead_id").isNotNull() & col("activity_ts").isNotNull()
    )


def read_lead_opportunities(crm: Crm, *columns: str) -> DataFrame:
    """Read opportunities with a non-null lead id, whether or not it exists in the leads table."""
    return crm.read("opportunities", "lead_id", *columns).where(
        col("lead_id").isNotNull()
    )


def get_first_touches(crm: Crm) -> DataFrame:
    """Return ``first_touch_at`` for every lead id with a touch, whether or not it exists in the leads table."""
    return (
        read_valid_touches(crm)
        .groupBy("lead_id")
        .agg(F.min("activity_ts").alias("first_touch_at"))
    )


def first_touches_of_run(crm: Crm, days: Days) -> DataFrame:
    """Wrap ``get_first_touches`` as a metric ``basis``. First touches need full history, so ``days`` is ignored."""
    return get_first_touches(crm)


def get_known_first_touches(crm: Crm) -> DataFrame:
    """Return the first touches of lead ids that exist in the leads table."""
    return get_first_touches(crm).join(
        crm.read("leads", "lead_id").distinct(), "lead_id", "left_semi"
    )


def compute_time_to_first_touch(crm: Crm, *columns: str) -> DataFrame:
    """Return ``wait`` per lead row with a ``created_at``: signed microseconds to first touch, null if untouched."""
    leads = crm.read("leads", "lead_id", "created_at", *columns).where(
        col("created_at").isNotNull()
    )
    wait_micros = micros_between("created_at", "first_touch_at").alias("wait")
    return skew_join(
        leads, get_first_touches(crm), "lead_id", crm.hot_keys("leads", "lead_id")
    ).select(*columns, wait_micros)


def build_lead_histories(crm: Crm) -> DataFrame:
    """Return one row per id in the leads table, including null, with its row count, touches, opportunities and stage.

    The three tables are unioned and aggregated in one shuffle. Spark's column pruning removes
    unselected measures all the way down to the scans.
    """
    events = union_by_name(
        crm.read("leads", "lead_id", "created_at").withColumn("is_lead", lit(True)),
        read_valid_touches(crm),
        read_lead_opportunities(crm, "close_date", "stage_name").withColumn(
            "is_opportunity", lit(True)
        ),
    )
    return (
        events.groupBy("lead_id")
        .agg(
            count("is_lead").alias("lead_rows"),
            F.min("created_at").alias("created_at"),
            count("activity_ts").alias("touches"),
            F.min("activity_ts").alias("first_touch_at"),
            F.max("activity_ts").alias("last_touch_at"),
            count("is_opportunity").alias("opps"),
            F.min("close_date").alias("first_opp_at"),
            F.min(when(is_won(), col("close_date"))).alias("first_win_at"),
        )
        .where(col("lead_rows") > 0)
        .withColumn("lead_stage", lead_stage(col("touches") > 0, col("opps") > 0))
    )
