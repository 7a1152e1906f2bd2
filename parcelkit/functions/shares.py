"""Rounded percentages and ratios computed in exact decimal arithmetic.

``round`` on a ``double`` can land on the wrong side of a half (201 of 20000
is 1.005 exactly, but not as a double). Counts are therefore cast to decimals
before dividing, rounded half up, and only then turned into ``double``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_COUNT = "decimal(18,0)"


def percent(count: Column, total: Column, digits: int = 2) -> Column:
    """``100 * count / total`` rounded half up; NULL when ``total`` is 0 or NULL."""
    num = count.cast(_COUNT) * F.lit(100).cast("decimal(3,0)")
    den = F.nullif(total.cast(_COUNT), F.lit(0).cast(_COUNT))
    return F.round(num / den, digits).cast("double")


def ratio(numerator: Column, denominator: Column, digits: int = 1) -> Column:
    """``numerator / denominator`` rounded half up; NULL when the denominator is 0."""
    den = F.nullif(denominator.cast(_COUNT), F.lit(0).cast(_COUNT))
    return F.round(numerator.cast(_COUNT) / den, digits).cast("double")
