"""Sums and ratios with explicit rules for nulls, zero divisors and rounding."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, try_divide, when

from funnelmill.functions import ColumnOrName, as_column

MONEY_TOTAL_TYPE = "decimal(24,2)"
WIDE_INTEGER_TYPE = "decimal(38,0)"


def or_zero(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def one_if(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 otherwise, to be summed into a count."""
    return when(condition, 1).otherwise(0).cast("bigint")


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum a column, optionally filtered by ``where``. Return 0 if there are no non-null values."""
    return or_zero(F.sum(value if where is None else when(where, as_column(value))))


def money(value: ColumnOrName) -> Column:
    """Cast an amount to the decimal type used for reported totals, replacing null with 0."""
    return or_zero(value).cast(MONEY_TOTAL_TYPE)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded quotient, or null if the denominator is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def exact_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, decimals: int = 4
) -> Column:
    """Divide two integers and round once, half away from zero. Return null unless the denominator is positive.

    Decimal division already rounds its result, and double rounding can be off by one in the last
    decimal place. Integer division avoids the intermediate rounding.
    """
    dividend = as_column(numerator).cast(WIDE_INTEGER_TYPE)
    divisor = as_column(denominator).cast(WIDE_INTEGER_TYPE)
    rounding_offset = when(dividend < 0, -divisor).otherwise(divisor)
    scaled_quotient = call_function(
        "div", dividend * (2 * 10**decimals) + rounding_offset, divisor * 2
    )
    return when(
        as_column(denominator) > 0, scaled_quotient * lit(Decimal(1).scaleb(-decimals))
    )
