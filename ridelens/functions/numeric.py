"""Exact ratios.

Spark divides decimals at a limited scale and doubles inexactly, so
``round(23 / 160 * 100, 2)`` gives 14.37 where the exact answer is 14.38.
Ratios here are computed on whole numbers: for a divisor ``d`` and a dividend
``n`` the quotient rounded half away from zero to ``p`` places is
``(2 * 10^p * |n| + |d|) div (2 * |d|)`` units of ``10^-p``, with the sign of
``n * d``. Callers scale money to whole cents first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE = "decimal(38,0)"


def rounded_quotient(num: Column, den: Column, places: int = 2, factor: int = 1) -> Column:
    """``factor * num / den`` rounded half away from zero to ``places`` decimals.

    ``num`` and ``den`` must hold whole numbers (longs or scale-0 decimals).
    NULL when either is NULL or the divisor is zero. Returned as a double.
    """
    unit = 10 ** places
    n = num.cast(WHOLE) * F.lit(factor)
    d = den.cast(WHOLE)
    magnitude = F.call_function("div", F.abs(n) * F.lit(2 * unit) + F.abs(d), F.abs(d) * F.lit(2))
    negative = (n < 0) != (d < 0)
    signed = F.when(negative & (magnitude != 0), -magnitude).otherwise(magnitude)
    return F.when(d != 0, signed.cast("double") / F.lit(float(unit)))


def unrounded_quotient(num: Column, den: Column, factor: int = 1) -> Column:
    """``factor * num / den`` as one double division of exact operands; NULL for a zero divisor."""
    n = (num.cast(WHOLE) * F.lit(factor)).cast("double")
    return F.when(den != 0, n / den.cast("double"))


def cents(amount: Column) -> Column:
    """A money amount with two decimals as whole cents."""
    return (amount * F.lit(100)).cast(WHOLE)


def exact_mean(total: Column, count: Column, places: int = 2, total_scale: int = 0) -> Column:
    """``total / count`` rounded half away from zero; ``total_scale`` decimals in ``total``."""
    if total_scale:
        return rounded_quotient((total * F.lit(10 ** total_scale)).cast(WHOLE),
                                count * F.lit(10 ** total_scale), places)
    return rounded_quotient(total, count, places)
