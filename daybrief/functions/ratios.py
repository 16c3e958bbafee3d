"""Ratios of counts, truncated or rounded using integer arithmetic.

Floating-point arithmetic would truncate 29/100 to 0.28 and let representation error decide rounding ties. Every
ratio is null when the divisor is zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide and truncate the quotient toward zero."""
    return F.call_function("div", dividend, F.nullif(divisor, F.lit(0)))


def divide_half_even(dividend: Column, divisor: Column) -> Column:
    """Divide and round to the nearest integer, with ties to even. The divisor must be non-negative."""
    quotient = integer_divide(F.abs(dividend), divisor)
    # Adding the parity makes a tie round up only when the quotient is odd.
    rounds_up = F.try_mod(F.abs(dividend), divisor) * 2 + quotient % 2 > divisor
    return F.when(dividend < 0, -1).otherwise(1) * (quotient + rounds_up.cast("int"))


def truncated_ratio(dividend: str, divisor: str) -> Column:
    """Return the ratio of two count columns truncated to two decimals, e.g. 2/3 gives 0.66."""
    return F.expr(f"(`{dividend}` * 100 div nullif(`{divisor}`, 0)) / 100")


def ctr() -> Column:
    """Compute the click-through rate from ``likes`` and ``views``, aliased as ``ctr``."""
    return truncated_ratio("likes", "views").alias("ctr")


def rounded_share(part: str, total: str) -> Column:
    """Return the ratio of two count columns rounded half to even at three decimals, e.g. 1/16 gives 0.062."""
    return divide_half_even(F.col(part) * 1000, F.col(total)) / 1000


def percent_change(value: Column, baseline: Column) -> Column:
    """Return the percent change between two integers, rounded half to even at two decimals."""
    return (
        divide_half_even((value - baseline).cast("decimal(20,0)") * 10_000, baseline)
        / 100
    )


def to_hundredths(value: Column) -> Column:
    """Scale a value with at most two decimals to integer hundredths, so sums are exact and order-independent."""
    return F.round(value * 100).cast("bigint")
