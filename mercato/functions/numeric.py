"""Numeric helpers shared by every model.

Money is summed in whole cents as 64-bit integers, so totals are exact and do not
depend on the order in which partitions are combined.  Two-decimal rounding
halves away from zero on the binary value, the same on every engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round2(x: Column | str) -> Column:
    """Round to two decimals, halves away from zero; NULL stays NULL.

    ``sign(x) * floor(|x| * 100 + 0.5) / 100``; adding 0.0 turns -0.0 into 0.0.
    """
    x = _col(x).cast("double")
    return F.signum(x) * F.floor(F.abs(x) * F.lit(100.0) + F.lit(0.5)).cast("double") / F.lit(100.0) + F.lit(0.0)


def cents(x: Column | str) -> Column:
    """A money amount as whole cents (bigint), NaN treated as NULL."""
    x = nan_to_null(_col(x).cast("double"))
    return F.round(x * F.lit(100.0)).cast("long")


def money_sum(x: Column | str) -> Column:
    """Exact sum of a money column to the cent; NULLs skipped, NULL if none."""
    return F.sum(cents(x)).cast("double") / F.lit(100.0)


def cents_to_money(total_cents: Column | str) -> Column:
    """Turn an aggregated cent total back into a double amount."""
    return _col(total_cents).cast("double") / F.lit(100.0)


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true, as bigint; 0 for an empty group."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def pct(part: Column | str, whole: Column | str) -> Column:
    """``round2(100 * part / whole)``; NULL when ``whole`` is 0 or NULL."""
    return round2(F.try_divide(F.lit(100.0) * _col(part).cast("double"), _col(whole).cast("double")))


def nan_to_null(x: Column | str) -> Column:
    """NaN becomes NULL; other values unchanged."""
    x = _col(x)
    return F.when(~F.isnan(x), x)


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` in double, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def quote(name: str) -> str:
    """A column name quoted for Spark SQL text."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """A string literal for Spark SQL text."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def round2_sql(x: str) -> str:
    """SQL text of :func:`round2` applied to the SQL expression ``x``."""
    v = f"CAST(({x}) AS DOUBLE)"
    return f"(signum({v}) * CAST(floor(abs({v}) * 100.0D + 0.5D) AS DOUBLE) / 100.0D + 0.0D)"


def pct_sql(part: str, whole: str) -> str:
    """SQL text of :func:`pct`: ``round2(100 * part / whole)``, NULL when ``whole`` is 0 or NULL."""
    return round2_sql(f"try_divide(100.0D * CAST(({part}) AS DOUBLE), CAST(({whole}) AS DOUBLE))")
