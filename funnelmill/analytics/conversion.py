"""Lead conversion reports by age, weekly cohort, source and industry."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    datediff,
    desc,
    explode,
    floor,
    greatest,
    lit,
    product,
    sequence,
    when,
)

from funnelmill.days import Day, as_day
from funnelmill.defaults import YEAR_END
from funnelmill.functions.numbers import money, ratio, total
from funnelmill.functions.sales import or_unknown, won_amount
from funnelmill.functions.times import day_of, period_start
from funnelmill.metrics.lead_facts import (
    build_lead_histories,
    read_lead_opportunities,
    read_valid_touches,
)
from funnelmill.operators.combine import union_by_name
from funnelmill.operators.skew import skew_join
from funnelmill.sources import Source, open_crm

COHORT_WEEKS = 13


def conversion_survival_curve(
    spark: SparkSession, source: Source, as_of: Day = YEAR_END
) -> DataFrame:
    """Compute the Kaplan-Meier share of leads still without an opportunity, by lead source and age in days.

    Leads with no opportunity by ``as_of`` are right-censored at their age on that day, so recent leads are
    not treated as failed conversions.
    """
    crm = open_crm(spark, source)
    as_of = as_day(as_of)
    within_cutoff = F.col("metric_date") <= as_of
    leads = crm.dated("leads", "lead_id", "lead_source").where(within_cutoff)
    deals = crm.dated("opportunities", "lead_id").where(within_cutoff)
    first_deals = deals.groupBy("lead_id").agg(F.min("metric_date").alias("reached"))
    age = greatest(datediff(coalesce("reached", lit(as_of)), "metric_date"), lit(0))
    age_window = Window.partitionBy("lead_source").orderBy("age_days")
    return (
        skew_join(leads, first_deals, "lead_id", crm.hot_keys("leads", "lead_id"))
        .groupBy(or_unknown("lead_source"), age.alias("age_days"))
        .agg(count("*").alias("at_risk"), count("reached").alias("conversions"))
        .withColumn(
            "at_risk",
            F.sum("at_risk").over(
                Window.partitionBy("lead_source").orderBy(desc("age_days"))
            ),
        )
        .where(F.col("conversions") > 0)
        .withColumn(
            "unconverted_share",
            product(1 - ratio("conversions", "at_risk")).over(age_window),
        )
    )


def lead_cohort_conversion(spark: SparkSession, source: Source) -> DataFrame:
    """Track weekly cohorts for 13 weeks, with cumulative counts of leads that had a touch, opportunity or win."""
    cohort_week = period_start("created_at", "week")
    milestones = {
        "touched_leads": "first_touch_at",
        "opp_leads": "first_opp_at",
        "won_leads": "first_win_at",
    }

    def week_index(ts_col: str) -> Column:
        """Return the zero-based week in which the milestone was reached, or null if not within ``COHORT_WEEKS``."""
        week = floor(datediff(day_of(ts_col), cohort_week) / 7)
        return when(week < COHORT_WEEKS, greatest(week, lit(0)))

    return (
        build_lead_histories(open_crm(spark, source))
        .dropna(subset=["lead_id", "created_at"])
        .groupBy(
            cohort_week.alias("cohort_week"),
            *[week_index(col).alias(name) for name, col in milestones.items()],
        )
        .count()
        .withColumn("week_number", explode(sequence(lit(0), lit(COHORT_WEEKS - 1))))
        .groupBy("cohort_week", "week_number")
        .agg(
            total("count").alias("cohort_size"),
            *[
                total("count", where=F.col(name) <= F.col("week_number")).alias(name)
                for name in milestones
            ],
        )
        .withColumn("opp_rate", ratio("opp_leads", "cohort_size"))
    )


def lead_source_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate engagement, conversion and won revenue by lead source and account industry.

    A null source or industry marks a subtotal row; missing values are reported as 'Unknown'.
    """
    crm = open_crm(spark, source)
    leads = crm.read("leads", "lead_id", "account_id", "lead_source")
    deals = read_lead_opportunities(crm, "amount", "stage_name").select(
        "lead_id", lit(True).alias("is_opportunity"), won_amount().alias("revenue_won")
    )
    outcomes = (
        union_by_name(read_valid_touches(crm), deals)
        .groupBy("lead_id")
        .agg(
            (count("activity_ts") > 0).alias("engaged"),
            (count("is_opportunity") > 0).alias("with_opp"),
            F.sum("revenue_won").alias("revenue_won"),
        )
    )
    industries = crm.read("accounts", "account_id", "industry")
    with_industry = skew_join(
        leads, industries, "account_id", crm.hot_keys("leads", "account_id")
    )
    segment_totals = (
        skew_join(with_industry, outcomes, "lead_id", crm.hot_keys("leads", "lead_id"))
        .groupBy(or_unknown("lead_source"), or_unknown("industry"))
        .agg(
            count("*").alias("lead_count"),
            count_if("engaged").alias("engaged"),
            count_if("with_opp").alias("with_opp"),
            F.sum("revenue_won").alias("revenue_won"),
        )
    )
    return (
        segment_totals.cube("lead_source", "industry")
        .agg(
            *[
                total(name).alias(name)
                for name in ("lead_count", "engaged", "with_opp")
            ],
            money(F.sum("revenue_won")).alias("revenue_won"),
        )
        .where(F.col("lead_count") > 0)
        .withColumn("opp_rate", ratio("with_opp", "lead_count"))
    )
