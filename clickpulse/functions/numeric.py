"""Small numeric helpers shared by several queries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(value: Column, divisor: int) -> Column:
    """Integer division rounding toward minus infinity, exact for longs."""
    d = F.lit(divisor)
    return ((value - F.pmod(value, d)) / d).cast("bigint")


def micros_between(later: Column, earlier: Column) -> Column:
    """Microseconds from ``earlier`` to ``later`` (negative when later is earlier)."""
    return F.unix_micros(later) - F.unix_micros(earlier)


def weibull_quantile(sorted_values: Column, n: Column, q: float) -> Column:
    """Quantile ``q`` of an ascending array of ``n`` numbers.

    The value at 1-based position ``q (n + 1)``, clamped to ``[1, n]`` and
    interpolated linearly between neighbours (``numpy.quantile`` with
    ``method="weibull"``), which is how the stream histogram metric reports
    quantiles.  Null for an empty array.
    """
    pos = F.least(F.greatest(F.lit(q) * (n + 1), F.lit(1.0)), n.cast("double"))
    lo = F.floor(pos).cast("int")
    hi = F.ceil(pos).cast("int")
    lo_v = F.element_at(sorted_values, lo).cast("double")
    hi_v = F.element_at(sorted_values, hi).cast("double")
    return F.when(n > 0, lo_v + (pos - lo) * (hi_v - lo_v))
