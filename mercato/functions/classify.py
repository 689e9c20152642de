"""Business classifiers: a state-to-region lookup and threshold ladders.

Every classifier is a plain ``CASE`` expression built from Spark's ``when``; the
first matching rule wins and NULL takes the default label.  Thresholds are
inclusive lower bounds and can be overridden by callers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Brazilian state codes per macro-region, as the warehouse assigns them.
REGIONS: dict[str, tuple[str, ...]] = {
    "Southeast": ("SP", "RJ", "MG", "ES"),
    "Northeast": ("BA", "PE", "CE", "RN", "PB", "AL", "SE", "PI", "MA"),
    "South": ("SC", "RS", "PR"),
    "Center-West": ("DF", "GO", "MT", "MS"),
    "North": ("AM", "RR", "AP", "PA", "TO", "AC", "RO"),
}

# Ladders: (inclusive lower bound, label), highest first, then the default label.
ORDER_RATING = ((4.5, "Excellent"), (4.0, "Very Good"), (3.0, "Good"), (2.0, "Fair"), (1.0, "Poor"))
CUSTOMER_SEGMENT = ((1000.0, "High Value"), (500.0, "Medium Value"))
SALES_CATEGORY = ((100, "Best Seller"), (50, "Popular"), (10, "Moderate Sales"))
SELLER_TIER = ((50000.0, "Top Tier"), (20000.0, "High Volume"), (5000.0, "Medium Volume"))
DELIVERY_PERFORMANCE = ((95.0, "Excellent"), (85.0, "Good"), (70.0, "Fair"))

# Review score to sentiment label.
SENTIMENT = {5: "Very Positive", 4: "Positive", 3: "Neutral", 2: "Negative", 1: "Very Negative"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lookup(value: Column | str, groups: dict, default: str) -> Column:
    """Label of the group whose members contain ``value``; ``default`` otherwise."""
    v = _col(value)
    expr = None
    for label, members in groups.items():
        cond = v.isin(list(members))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def ladder(value: Column | str, steps: Sequence[tuple[float, str]], default: str) -> Column:
    """First label whose threshold ``value`` reaches; ``default`` below all and for NULL."""
    v = _col(value)
    expr = None
    for bound, label in steps:
        cond = v >= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def region(state: Column | str, regions: dict[str, tuple[str, ...]] = REGIONS) -> Column:
    """Macro-region of a two-letter state code; exact match, 'Unknown' otherwise."""
    return lookup(state, regions, "Unknown")


def payment_term_category(installments: Column | str) -> Column:
    """1 Immediate; 2-3 Short-term; 4-6 Medium-term; anything else Long-term."""
    n = _col(installments)
    return (
        F.when(n == 1, F.lit("Immediate"))
        .when(n.between(2, 3), F.lit("Short-term"))
        .when(n.between(4, 6), F.lit("Medium-term"))
        .otherwise(F.lit("Long-term"))
    )


def sentiment(score: Column | str) -> Column:
    """Sentiment label of a 1-5 review score; 'Unknown' for any other value."""
    return lookup(score, {label: (s,) for s, label in SENTIMENT.items()}, "Unknown")


def order_rating_category(avg_rating: Column | str) -> Column:
    """Rating class of an order on its unrounded mean score."""
    return ladder(avg_rating, ORDER_RATING, "No Rating")


def product_rating_category(avg_rating: Column | str) -> Column:
    """Rating class of a product on its mean score already rounded to 2 dp."""
    return ladder(avg_rating, ORDER_RATING, "Not Rated")


def customer_segment(lifetime_value: Column | str, steps=CUSTOMER_SEGMENT) -> Column:
    """High / Medium / Low Value by lifetime value; NULL is Low Value."""
    return ladder(lifetime_value, steps, "Low Value")


def sales_category(items_sold: Column | str, steps=SALES_CATEGORY) -> Column:
    """Best Seller / Popular / Moderate Sales / Low Sales by items sold."""
    return ladder(items_sold, steps, "Low Sales")


def seller_tier(revenue: Column | str, steps=SELLER_TIER) -> Column:
    """Top Tier / High Volume / Medium Volume / Emerging by revenue."""
    return ladder(revenue, steps, "Emerging")


def delivery_performance(on_time_pct: Column | str, steps=DELIVERY_PERFORMANCE) -> Column:
    """Excellent / Good / Fair / Needs Improvement by on-time percentage."""
    return ladder(on_time_pct, steps, "Needs Improvement")
