"""Deal scoring: predict win probability from size, lead source and activity before the close date."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, struct, when

from funnelmill.days import Day, as_day
from funnelmill.functions.sales import is_lost, is_won
from funnelmill.functions.times import day_of
from funnelmill.models.classifier import Classifier
from funnelmill.models.features import (
    AMOUNT_FEATURES,
    SIZE_FEATURES,
    TOUCH_COUNTS,
    account_features,
    all_events,
    find_hot_leads,
    count_prior_events,
    dampen_counts,
    lead_profiles,
    log_scale_features,
)
from funnelmill.operators.skew import HotKeys, skew_join
from funnelmill.session import materialize
from funnelmill.sources import Crm, Source, open_crm
from funnelmill.warehouse import Target, Warehouse, open_warehouse

WON, LOST, OPEN = "won", "lost", "open"
TYPICAL_AMOUNT = 5_000

WIN_MODEL = Classifier(
    "opportunity_win_model",
    numbers=(*TOUCH_COUNTS, "interactions", *AMOUNT_FEATURES, *SIZE_FEATURES),
    categories=("lead_source",),
)


def outcome(won: Column, lost: Column) -> Column:
    """Classify a deal as won, lost or open. A deal flagged as both won and lost, or as neither, is open."""
    return when(won == lost, OPEN).when(won, WON).otherwise(LOST).alias("outcome")


def with_lead_features(
    crm: Crm, deals: DataFrame, events: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Enrich each deal with ``AMOUNT_FEATURES``, its lead's source and rep, and event counts before its close date."""
    counts = count_prior_events(deals, events, hot_keys)
    leads = lead_profiles(crm).select("lead_id", "lead_source", "rep_id")
    lead_history = counts.withColumns(dampen_counts(counts.columns[2:])).join(
        leads, "lead_id", "left"
    )
    enriched_deals = skew_join(
        deals,
        lead_history,
        ["lead_id", "metric_date"],
        crm.hot_keys("opportunities", "lead_id"),
    )
    return enriched_deals.select("*", *log_scale_features("amount", TYPICAL_AMOUNT))


def deal_features(crm: Crm) -> DataFrame:
    """Build features for each deal that has a close date.

    Attributes come from the row with the latest close date; ``outcome`` is derived from all of the deal's rows.
    """
    attribute_cols = ("close_date", "amount", "lead_id", "account_id")
    deals = materialize(
        crm.read("opportunities", "opp_id", "stage_name", *attribute_cols)
        .groupBy("opp_id")
        .agg(
            F.max(struct(*attribute_cols)).alias("latest"),
            outcome(bool_or(is_won()), bool_or(is_lost())),
        )
        .select(
            "opp_id",
            "outcome",
            "latest.*",
            day_of("latest.close_date").alias("metric_date"),
        )
        .where(col("metric_date").isNotNull())
    )
    enriched_deals = with_lead_features(
        crm, deals, all_events(crm), find_hot_leads(crm)
    )
    return skew_join(
        enriched_deals,
        account_features(crm),
        "account_id",
        crm.hot_keys("opportunities", "account_id"),
    )


def opportunity_win_score(
    spark: SparkSession,
    source: Source,
    scored_from: Day = "2025-11-01",
    warehouse: Target = None,
) -> DataFrame:
    """Train on deals closed before ``scored_from``, save the model, and predict ``win_chance`` from that date on."""
    scored_from = as_day(scored_from)
    warehouse = open_warehouse(spark, warehouse)
    deals = materialize(deal_features(open_crm(spark, source)))
    train_df = deals.where(
        (col("metric_date") < scored_from) & (col("outcome") != OPEN)
    )
    WIN_MODEL.train(train_df.withColumn("label", col("outcome") == WON), warehouse)
    return _predict_win_probabilities(deals, scored_from, warehouse)


def score_new_deals(
    spark: SparkSession, source: Source, scored_from: Day, warehouse: Target
) -> DataFrame:
    """Score deals that close on or after ``scored_from`` with the saved model, without retraining."""
    return _predict_win_probabilities(
        deal_features(open_crm(spark, source)),
        as_day(scored_from),
        open_warehouse(spark, warehouse),
    )


def _predict_win_probabilities(
    deals: DataFrame, scored_from: Day, warehouse: Warehouse
) -> DataFrame:
    scoring_df = deals.where(col("metric_date") >= scored_from)
    return WIN_MODEL.predict(scoring_df, warehouse, "win_chance").select(
        "opp_id", "outcome", "win_chance"
    )
