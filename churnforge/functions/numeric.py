"""Exact rounding for reported figures.

Reported percentages and means round half away from zero on the exact
value.  Ratios of counts (and of decimal sums) are therefore computed with
integer arithmetic, never through a double or a truncated decimal quotient
that could round twice.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_int_decimal(col: Column) -> Column:
    return col.cast("decimal(38,0)")


def round_div(num: Column, den: Column, scale: int = 2, num_scale: int = 0, precision: int = 20) -> Column:
    """round(num / den, scale), half away from zero, exactly.

    ``num`` is an integer or a decimal with at most ``num_scale`` fraction
    digits; ``den`` is a positive integer count.  Null or zero ``den`` gives null.
    """
    factor = 10**num_scale
    n = _as_int_decimal(num * F.lit(factor)) if num_scale else _as_int_decimal(num)
    d = _as_int_decimal(den) * F.lit(factor)
    magnitude = (F.abs(n) * F.lit(2 * 10**scale) + d).cast("decimal(38,0)")
    divisor = F.nullif(d * F.lit(2), F.lit(0)).cast("decimal(38,0)")
    # It stands here once, as the JVM doesn't compile the code of a query that grows too long.
    whole = F.call_function("div", magnitude, divisor)
    signed = whole * F.signum(n).cast("int")
    unit = F.lit(Decimal(1).scaleb(-scale)) if scale else F.lit(Decimal(1))
    return (signed * unit).cast(f"decimal({precision},{scale})")


def pct(num: Column, den: Column, scale: int = 2, precision: int = 10) -> Column:
    """round(100 * num / den, scale) for integer counts, half away from zero; null when den is 0."""
    return round_div(num * F.lit(100), den, scale, precision=precision)


def round_half_away(col: Column, scale: int = 2, precision: int = 20) -> Column:
    """Round a decimal (exact) or double (shortest repr) half away from zero."""
    return F.round(col, scale).cast(f"decimal({precision},{scale})")


def mean_rounded(col: Column, scale: int = 2, num_scale: int = 0, precision: int = 20) -> Column:
    """Exact mean of non-null integer/decimal values rounded half away from zero (aggregate)."""
    return round_div(F.sum(col), F.count(col), scale, num_scale=num_scale, precision=precision)
