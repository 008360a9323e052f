"""Business rules for the derived columns in silver and gold.

Nulls match no condition and fall through to a rule's default label: a product with no weight is
Heavy, a review with no score is Negative, and an undelivered order is Slow.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# DELIVERED and CANCELED are the terminal order statuses.
DELIVERED = "delivered"
CANCELED = "canceled"
DELAYED = "Delayed In Transit"
IN_TRANSIT = "In Transit OnTime"

SENTIMENTS = ("Negative", "Neutral", "Positive")

# Default classification thresholds for weight (grams), lead time (days), review score and item price.
LIGHT_BELOW_G = 2000
MEDIUM_BELOW_G = 10000
FLASH_MAX_DAYS = 2
STANDARD_MAX_DAYS = 7
NEUTRAL_SCORE = 3
HIGH_TICKET_THRESHOLD = 500


def case_when(cases: dict[str, Column], default: str | None) -> Column:
    """Return the label of the first matching condition, or `default` if none match."""
    return F.coalesce(
        *(F.when(condition, label) for label, condition in cases.items()),
        F.lit(default),
    )


def is_true(condition: Column) -> Column:
    """Evaluate `condition`, treating null as false."""
    return condition.eqNullSafe(True)


def weight_class(
    grams: Column, light_below: int = LIGHT_BELOW_G, medium_below: int = MEDIUM_BELOW_G
) -> Column:
    return case_when(
        {"Light": grams < light_below, "Medium": grams < medium_below}, "Heavy"
    )


def volume(length: Column, height: Column, width: Column) -> Column:
    """Multiply three 32-bit dimensions into a 64-bit volume, returning null on overflow."""
    return F.try_multiply(length.cast("long") * height, width)


def sentiment(score: Column, neutral: int = NEUTRAL_SCORE) -> Column:
    return case_when(
        {"Positive": score > neutral, "Neutral": score == neutral}, "Negative"
    )


def star_rating(score: Column) -> Column:
    """Return the review score if it is between 1 and 5, otherwise null."""
    return F.when(score.between(1, 5), score)


def has_comment(message: Column) -> Column:
    """Check whether a message is longer than one character. Returns null for a null message."""
    return F.char_length(message) > 1


def is_high_ticket(price: Column, above: float = HIGH_TICKET_THRESHOLD) -> Column:
    return is_true(price > above)


def speed_class(
    lead_days: Column,
    flash_up_to: int = FLASH_MAX_DAYS,
    standard_up_to: int = STANDARD_MAX_DAYS,
) -> Column:
    cases = {
        "Flash (<48h)": lead_days <= flash_up_to,
        "Standard (1w)": lead_days <= standard_up_to,
    }
    return case_when(cases, "Slow (>1w)")


def delivery_status(
    status: Column, delay_days: Column, estimated_delivery: Column, as_of: datetime
) -> Column:
    """Classify an order's delivery status at `as_of`, relative to its estimated delivery time."""
    cases = {
        "Canceled": status == CANCELED,
        "Delivered Late": (status == DELIVERED) & (delay_days > 0),
        "Delivered OnTime": status == DELIVERED,
    }
    return case_when(cases, _transit_status(estimated_delivery, as_of))


def recompute_delivery_status(
    status: Column, estimated_delivery: Column, as_of: datetime
) -> Column:
    """Recompute a stored `delivery_status` at `as_of`. Only in-transit statuses can change."""
    return F.when(
        status.isin(DELAYED, IN_TRANSIT), _transit_status(estimated_delivery, as_of)
    ).otherwise(status)


def is_closed(status: Column) -> Column:
    return is_true(status.isin(DELIVERED, CANCELED))


def _transit_status(estimated_delivery: Column, as_of: datetime) -> Column:
    return case_when({DELAYED: estimated_delivery < F.lit(as_of)}, IN_TRANSIT)
