"""Reports with one row per account."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from funnelmill.functions.numbers import money, or_zero, total
from funnelmill.functions.sales import is_open, won_amount
from funnelmill.operators.checkpoints import with_group_totals
from funnelmill.operators.hierarchy import find_roots
from funnelmill.operators.skew import (
    repartition_unless_skewed,
    skew_join,
    drop_null_key,
)
from funnelmill.sources import Crm, Source, open_crm


def account_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize leads, touches, open amount and won revenue per account, without rolling up subsidiaries.

    A lead linked to two accounts counts toward both.
    """
    crm = open_crm(spark, source)
    leads = crm.read("leads", "lead_id", "account_id").dropna()
    hot_keys = drop_null_key(crm.hot_keys("leads", "lead_id"))
    touches = (
        crm.read("activities", "lead_id", "activity_ts")
        .groupBy("lead_id")
        .agg(count("*").alias("touches"), F.max("activity_ts").alias("last_touch_at"))
    )
    engagement = (
        skew_join(
            repartition_unless_skewed(leads, "lead_id", hot_keys).distinct(),
            touches,
            "lead_id",
            hot_keys,
        )
        .groupBy("account_id")
        .agg(
            count("*").alias("lead_count"),
            F.sum("touches").alias("touches"),
            F.max("last_touch_at").alias("last_touch_at"),
        )
    )
    return (
        crm.read("accounts", "account_id", "account_name")
        .join(engagement, "account_id", "left")
        .join(_aggregate_opportunities_by_account(crm), "account_id", "left")
        .select(
            "account_id",
            "account_name",
            or_zero("lead_count").alias("lead_count"),
            or_zero("touches").alias("touches"),
            "last_touch_at",
            or_zero("opps").alias("opps"),
            money("revenue_won").alias("revenue_won"),
            money("open_amount").alias("open_amount"),
        )
    )


def account_hierarchy_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return each account's root account at any depth, with the size and won revenue of its corporate family.

    An account with an unknown parent is a root. An account whose parent chain contains a cycle has no family.
    """
    crm = open_crm(spark, source)
    accounts = crm.read("accounts", "account_id", "parent_account_id")
    known_parents = accounts.select(
        col("account_id").alias("parent_account_id"), col("account_id").alias("parent")
    )
    edges = skew_join(
        accounts,
        known_parents,
        "parent_account_id",
        crm.hot_keys("accounts", "parent_account_id"),
    )
    hierarchy = (
        find_roots(edges.select(col("account_id").alias("node"), "parent"))
        .toDF("account_id", "root_account_id", "depth")
        .join(_aggregate_opportunities_by_account(crm), "account_id", "left")
        .select(
            "account_id",
            "root_account_id",
            col("depth").cast("int"),
            money("revenue_won").alias("own_revenue"),
        )
    )
    family_aggs = [
        count("*").alias("family_size"),
        money(F.sum("own_revenue")).alias("family_revenue"),
    ]
    return with_group_totals(hierarchy, "root_account_id", *family_aggs)


def _aggregate_opportunities_by_account(crm: Crm) -> DataFrame:
    return (
        crm.read("opportunities", "account_id", "amount", "stage_name")
        .groupBy("account_id")
        .agg(
            count("*").alias("opps"),
            total(won_amount()).alias("revenue_won"),
            total("amount", where=is_open()).alias("open_amount"),
        )
    )
