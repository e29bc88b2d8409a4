"""Numeric Column helpers: exact decimal ratios, money parsing, labels.

Spark's decimal division keeps only six fractional digits once precision runs
out, so rounding its quotient again can round twice. The ratio helpers here
work on unscaled integers and an exact remainder instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEC0 = "decimal(38,0)"


def _unscaled(c: Column, scale: int) -> Column:
    """The decimal value times 10**scale, as an exact decimal(38,0)."""
    return (c * F.lit(10**scale)).cast(DEC0)


def _exact_floor_div(a: Column, b: Column) -> Column:
    """floor(a / b) for non-negative integral decimals, computed exactly."""
    return ((a - a % b) / b).cast(DEC0)


def ratio_half_away(num: Column, num_scale: int, den: Column, den_scale: int, scale: int) -> Column:
    """Exact ``num / den`` rounded half away from zero to ``scale`` decimals.

    ``num`` and ``den`` hold at most ``num_scale`` / ``den_scale`` fractional
    digits (an integer column has scale 0). Null when either side is null or
    ``den`` is zero. The result type is ``decimal(38, scale)``.
    """
    a = (_unscaled(num, num_scale) * F.lit(10 ** (scale + den_scale))).cast(DEC0)
    b = (_unscaled(den, den_scale) * F.lit(10**num_scale)).cast(DEC0)
    magnitude = _exact_floor_div(
        (F.lit(2) * F.abs(a) + F.abs(b)).cast(DEC0), (F.lit(2) * F.abs(b)).cast(DEC0)
    )
    signed = F.when((a < 0) != (b < 0), -magnitude).otherwise(magnitude)
    return F.when(b != 0, (signed / F.lit(10**scale)).cast(f"decimal(38,{scale})"))


def mean_half_away(total: Column, total_scale: int, count: Column, scale: int) -> Column:
    """Exact ``total / count`` rounded half away from zero; null for a zero count."""
    return ratio_half_away(total, total_scale, count, 0, scale)


def money_or_zero(text: Column) -> Column:
    """Delete '£' and ',' and read a signed decimal; blank or junk gives 0."""
    cleaned = F.trim(F.translate(text, "£,", ""))
    return F.coalesce(cleaned.try_cast("decimal(38,2)"), F.lit(0).cast("decimal(38,2)"))


def percent_label(fraction: Column) -> Column:
    """``fraction`` times 100, rounded half away from zero to 2 places, plus '%'."""
    return F.concat(F.round(fraction * F.lit(100), 2).cast("decimal(38,2)").cast("string"), F.lit("%"))
