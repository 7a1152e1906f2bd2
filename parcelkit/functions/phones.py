"""Phone-number normalisation and plausibility.

A number is normalised by trimming outer spaces and removing every space and
dot. Of a party's two numbers, one is kept when it looks usable:

* both absent: none;
* exactly one present: that one, when longer than 4 characters;
* both present: the first, when both *suffixes* (the text after the fourth
  character) are whole numbers (optional sign, digits) whose sum is not 0.

An empty string counts as present, so a good first number is lost when the
second one is empty; the all-zero placeholder passes when alone. The sum test
compares signs and magnitudes as text, so it is exact for any length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = r"^([+-]?)([0-9]+)$"


def normalize_phone(c: Column) -> Column:
    """Trim, then drop every space and dot; NULL stays NULL, '' stays ''."""
    return F.replace(F.replace(F.trim(c), F.lit(" "), F.lit("")), F.lit("."), F.lit(""))


def _suffix_parts(t: Column) -> tuple[Column, Column, Column]:
    """(is whole number, is negative, magnitude without leading zeros)."""
    suffix = F.substring(t, 5, 1 << 30)
    ok = F.coalesce(suffix.rlike(_WHOLE), F.lit(False))
    negative = F.regexp_extract(suffix, _WHOLE, 1) == F.lit("-")
    magnitude = F.regexp_replace(F.regexp_extract(suffix, _WHOLE, 2), r"^0+", "")
    return ok, negative, magnitude


def plausible_phone(t1: Column, t2: Column) -> Column:
    """The usable number of a party from its two normalised numbers."""
    ok1, neg1, mag1 = _suffix_parts(t1)
    ok2, neg2, mag2 = _suffix_parts(t2)
    sum_is_zero = (mag1 == mag2) & ((mag1 == F.lit("")) | (neg1 != neg2))
    return (
        F.when(t1.isNull() & t2.isNull(), F.lit(None).cast("string"))
        .when(t1.isNull(), F.when(F.length(t2) > 4, t2))
        .when(t2.isNull(), F.when(F.length(t1) > 4, t1))
        .when(ok1 & ok2 & ~sum_is_zero, t1)
    )
