"""Exact arithmetic for monetary amounts.

Tables store amounts as doubles, but floating-point sums depend on task completion order.
Amounts are therefore summed and compared as decimals, then cast back to double. This is exact
for any number of amounts, provided each is below one billion and has at most six decimal places.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_decimal(amount: Column | str) -> Column:
    """Cast a stored amount to decimal."""
    return (F.col(amount) if isinstance(amount, str) else amount).try_cast(
        "decimal(28,6)"
    )


def total(amount: Column | str) -> Column:
    """Aggregate non-null amounts into an exact sum, or null if there are none."""
    return F.sum(to_decimal(amount))


def round_to_cents(amount: Column) -> Column:
    """Round a decimal amount half up to the nearest cent."""
    return F.round(amount, 2)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator` as a double, or null if `denominator` is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def rounded_mean(exact_sum: Column, count: Column, decimal_places: int) -> Column:
    """Return `exact_sum / count` rounded half up to `decimal_places`, or null if `count` is 0.

    `round(exact_sum / count)` would round twice, because decimal division already rounds to a fixed scale.
    """
    scale_factor = 10**decimal_places
    numerator = F.abs(exact_sum) * (2 * scale_factor) + count
    scaled_mean = F.try_divide(numerator - F.try_mod(numerator, 2 * count), 2 * count)
    return (
        F.when(exact_sum < 0, -scaled_mean).otherwise(scaled_mean).cast("double")
        / scale_factor
    )


def format_amount(amount: Column) -> Column:
    """Format an amount for reports with thousands separators and two decimal places, e.g. 1,234.50."""
    return F.format_number(round_to_cents(amount), 2)
