"""Lead scoring: predict conversion to an opportunity from each lead's first week."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from funnelmill.days import Day, as_day
from funnelmill.defaults import QUARTER_START
from funnelmill.functions.numbers import one_if
from funnelmill.functions.times import day_of, interval
from funnelmill.metrics.lead_facts import read_lead_opportunities
from funnelmill.models.classifier import Classifier
from funnelmill.models.features import (
    SIZE_FEATURES,
    TOUCH_COUNTS,
    account_features,
    all_events,
    find_hot_leads,
    dampen_counts,
    lead_profiles,
)
from funnelmill.operators.combine import sum_by
from funnelmill.operators.skew import skew_join
from funnelmill.session import materialize
from funnelmill.sources import Crm, Source, open_crm
from funnelmill.warehouse import Target, Warehouse, open_warehouse

FIRST_WEEK = timedelta(days=7)
EVENT_COUNTS = (*TOUCH_COUNTS, "interactions")

LEAD_MODEL = Classifier(
    "lead_conversion_model",
    numbers=(*EVENT_COUNTS, "was_touched", *SIZE_FEATURES),
    categories=("lead_source", "industry"),
)


def lead_features(crm: Crm) -> DataFrame:
    """Build source, account and first-week event features plus the ``converted`` label for leads with a creation date."""
    leads = materialize(lead_profiles(crm).where(col("created_at").isNotNull()))
    events = skew_join(
        all_events(crm),
        leads.select("lead_id", "created_at"),
        "lead_id",
        find_hot_leads(crm),
        "inner",
    )
    first_week_events = events.where(
        col("time") < col("created_at") + interval(FIRST_WEEK)
    )
    return (
        skew_join(
            leads,
            account_features(crm),
            "account_id",
            crm.hot_keys("leads", "account_id"),
        )
        .join(
            sum_by(["lead_id"], first_week_events.select("lead_id", *EVENT_COUNTS)),
            "lead_id",
            "left",
        )
        .join(
            read_lead_opportunities(crm).distinct().withColumn("converted", lit(True)),
            "lead_id",
            "left",
        )
        .withColumns(
            {
                **dampen_counts(EVENT_COUNTS),
                "was_touched": one_if(col("touches") > 0),
                "converted": col("converted").isNotNull(),
            }
        )
    )


def lead_conversion_score(
    spark: SparkSession,
    source: Source,
    scored_from: Day = QUARTER_START,
    warehouse: Target = None,
) -> DataFrame:
    """Train on leads created before ``scored_from``, save the model, and score leads created on or after that date.

    ``score`` is the probability of converting to an opportunity; ``converted`` is the outcome observed so far.
    """
    scored_from = as_day(scored_from)
    warehouse = open_warehouse(spark, warehouse)
    leads = materialize(lead_features(open_crm(spark, source)))
    train_df = leads.where(day_of("created_at") < scored_from)
    LEAD_MODEL.train(train_df.withColumnRenamed("converted", "label"), warehouse)
    return _predict_scores(leads, scored_from, warehouse)


def score_new_leads(
    spark: SparkSession, source: Source, scored_from: Day, warehouse: Target
) -> DataFrame:
    """Score leads created on or after ``scored_from`` with the saved model, without retraining."""
    return _predict_scores(
        lead_features(open_crm(spark, source)),
        as_day(scored_from),
        open_warehouse(spark, warehouse),
    )


def _predict_scores(
    leads: DataFrame, scored_from: Day, warehouse: Warehouse
) -> DataFrame:
    scoring_df = leads.where(day_of("created_at") >= scored_from)
    return LEAD_MODEL.predict(scoring_df, warehouse, "score").select(
        "lead_id", "converted", "score"
    )
