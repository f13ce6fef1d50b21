"""Business rules shared by all jobs: deal outcomes, activity types, lead stages and unassigned records."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, lower, when

UNKNOWN = "Unknown"
UNASSIGNED_REP_ID = -1
UNASSIGNED_REP_NAME = "Unassigned"

# The derived funnel stages, from lowest to highest.
UNENGAGED = "Unengaged"
ENGAGED = "Engaged"
CONVERTED = "Converted to Opportunity"
LEAD_STAGES = (UNENGAGED, ENGAGED, CONVERTED)

ACTIVITY_TYPES = ("Call", "Email", "Meeting", "Task", "Demo")


def or_unknown(column: str) -> Column:
    """Replace nulls with 'Unknown', keeping the column name."""
    return coalesce(column, lit(UNKNOWN)).alias(column)


def equals_ignore_case(column: str, value: str) -> Column:
    """Check case-insensitive equality without trimming whitespace. Return false for null."""
    return lower(column).eqNullSafe(value.lower())


def is_won() -> Column:
    """Check whether a deal's stage name contains 'won', since the CRM has no outcome flag."""
    return _stage_name_contains("won")


def is_lost() -> Column:
    """Check whether a deal's stage name contains 'lost'. A deal can match both this and ``is_won``."""
    return _stage_name_contains("lost")


def is_open() -> Column:
    """Check whether a deal is neither won nor lost. A null stage name counts as open."""
    return ~is_won() & ~is_lost()


def won_amount() -> Column:
    """Return the amount for won deals and null otherwise."""
    return when(is_won(), col("amount"))


def lead_stage(is_touched: Column, has_opportunity: Column) -> Column:
    """Derive a lead's funnel stage. An untouched lead is 'Unengaged' even when it has an opportunity."""
    return (
        when(is_touched & has_opportunity, CONVERTED)
        .when(is_touched, ENGAGED)
        .otherwise(UNENGAGED)
    )


def activity_counts() -> list[Column]:
    """Return aggregate expressions that count calls, emails, meetings and total activities of any type."""
    return [
        count_if(equals_ignore_case("activity_type", "Call")).alias("calls"),
        count_if(equals_ignore_case("activity_type", "Email")).alias("emails"),
        count_if(equals_ignore_case("activity_type", "Meeting")).alias("meetings"),
        count("*").alias("total_activities"),
    ]


def _stage_name_contains(substring: str) -> Column:
    return expr(f"coalesce(stage_name ILIKE '%{substring}%', false)")
