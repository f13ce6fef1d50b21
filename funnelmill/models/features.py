"""Model features. All are available at prediction time, which prevents target leakage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log, log1p, struct, when

from funnelmill.functions.numbers import one_if, or_zero
from funnelmill.functions.sales import equals_ignore_case
from funnelmill.functions.times import day_of
from funnelmill.metrics.lead_facts import read_valid_touches
from funnelmill.operators.combine import union_by_name, sum_by
from funnelmill.operators.daily import running_total
from funnelmill.operators.skew import HotKeys, skew_join
from funnelmill.sources import Crm

TOUCH_COUNTS = ("touches", "meetings")
AMOUNT_FEATURES = ("log_amount", "has_amount")
SIZE_FEATURES = ("log_employees", "has_employees")


def lead_profiles(crm: Crm) -> DataFrame:
    """Return ``created_at``, ``lead_source``, ``account_id`` and ``rep_id`` from the earliest row per lead ID."""
    columns = ("created_at", "lead_source", "account_id", "rep_id")
    earliest_row = F.min(struct(col("created_at").isNull().alias("undated"), *columns))
    leads = crm.read("leads", "lead_id", *columns).where(col("lead_id").isNotNull())
    return leads.groupBy("lead_id").agg(
        *[earliest_row[name].alias(name) for name in columns]
    )


def account_features(crm: Crm) -> DataFrame:
    """Return each account's ``industry`` and ``SIZE_FEATURES``."""
    accounts = crm.read("accounts", "account_id", "industry", "employees")
    return accounts.select(
        "account_id", "industry", *log_scale_features("employees", typical=100)
    )


def log_scale_features(column: str, typical: float) -> list[Column]:
    """Return ``log_<column>``, the log ratio to ``typical``, and ``has_<column>``, a 0/1 flag for positive values."""
    is_positive = col(column) > 0
    return [
        when(is_positive, log(col(column).cast("double") / typical)).alias(
            f"log_{column}"
        ),
        one_if(is_positive).alias(f"has_{column}"),
    ]


def touch_events(crm: Crm) -> DataFrame:
    """Return activities as events with ``lead_id``, ``time`` and a 0/1 increment for each ``TOUCH_COUNTS`` column."""
    return read_valid_touches(crm, "activity_type").select(
        "lead_id",
        col("activity_ts").alias("time"),
        lit(1).alias("touches"),
        one_if(equals_ignore_case("activity_type", "Meeting")).alias("meetings"),
    )


def all_events(crm: Crm) -> DataFrame:
    """Union ``touch_events`` with interaction events, each of which has ``interactions`` set to 1."""
    interactions = (
        crm.read("interactions", "lead_id", "interaction_ts")
        .dropna()
        .toDF("lead_id", "time")
    )
    return union_by_name(
        touch_events(crm), interactions.withColumn("interactions", lit(1))
    )


def find_hot_leads(crm: Crm) -> HotKeys:
    """Return the lead IDs that are hot keys in ``all_events``."""
    return {
        **crm.hot_keys("interactions", "lead_id"),
        **crm.hot_keys("activities", "lead_id"),
    }


def dampen_counts(count_cols: Sequence[str]) -> dict[str, Column]:
    """Apply ``log1p`` to the count columns so that additional events have a diminishing effect."""
    return {name: log1p(or_zero(name)) for name in count_cols}


def count_prior_events(
    lead_days: DataFrame, events: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """For each distinct ``lead_id`` and ``metric_date``, count the lead's events strictly before that date."""
    count_cols = [name for name in events.columns if name not in ("lead_id", "time")]
    matched_events = skew_join(
        events, lead_days.select("lead_id").distinct(), "lead_id", hot_keys, "left_semi"
    )
    daily_counts = sum_by(
        ["lead_id", "metric_date"],
        matched_events.select(
            "lead_id", day_of("time").alias("metric_date"), *count_cols
        ),
        lead_days.select("lead_id", "metric_date", lit(1).alias("asked")),
    )
    prior_counts = {
        name: running_total(name, "lead_id") - col(name) for name in count_cols
    }
    return daily_counts.withColumns(prior_counts).where(col("asked") > 0).drop("asked")
