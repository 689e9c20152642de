"""Derived row-level measures and flags of the staged tables.

Each is a plain Column expression; flags are never NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mercato.functions.timeparse import days_between, whole_days


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def total_item_cost(price: Column | str, freight: Column | str) -> Column:
    """Line cost: price plus freight, a NULL freight counting as 0; NULL when the price is NULL."""
    return _col(price) + F.coalesce(_col(freight), F.lit(0.0))


def has_invalid_values(price: Column | str, freight: Column | str) -> Column:
    """True when the price or the freight is negative, otherwise false."""
    return F.coalesce((_col(price) < 0) | (_col(freight) < 0), F.lit(False))


def product_volume_liters(length: Column | str, height: Column | str, width: Column | str) -> Column:
    """Product of the three sides in cm over 1000, as double; NULL when any side is NULL."""
    return (_col(length) * _col(height) * _col(width) / F.lit(1000.0)).cast("double")


def incomplete_info(category: Column | str, weight: Column | str, length: Column | str) -> Column:
    """True when the category, weight or length is missing; height and width do not count."""
    return _col(category).isNull() | _col(weight).isNull() | _col(length).isNull()


def days_late(delivered: Column | str, estimated: Column | str) -> Column:
    """Calendar days from the estimate to the delivery; negative when early, NULL when undelivered."""
    return days_between(delivered, estimated)


def days_to_delivery(delivered: Column | str, purchased: Column | str) -> Column:
    """Calendar days from purchase to delivery; NULL when undelivered."""
    return days_between(delivered, purchased)


def days_to_respond(answered: Column | str, created: Column | str) -> Column:
    """Whole 24-hour periods from review creation to answer, truncated towards zero."""
    return whole_days(created, answered)


def delivered_on_time(status: Column | str, delivered: Column | str, estimated: Column | str) -> Column:
    """True when ``status`` is exactly 'DELIVERED' and delivery is at or before the estimate timestamp."""
    return F.coalesce((_col(status) == F.lit("DELIVERED")) & (_col(delivered) <= _col(estimated)), F.lit(False))


def seller_responded(answered: Column | str) -> Column:
    """True when an answer time exists."""
    return _col(answered).isNotNull()
