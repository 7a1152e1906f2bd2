"""Normalised matching keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def email_key(c: Column | str) -> Column:
    """E-mail match key: outer spaces trimmed, then upper-cased.

    Only the space character is trimmed; tabs and no-break spaces stay part of
    the key. Upper-casing is Unicode-aware (``ß`` becomes ``SS``).
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(c))


def location_code(country: Column | str, code: Column | str) -> Column:
    """``<country>-<code>``; NULL when either part is NULL."""
    country = F.col(country) if isinstance(country, str) else country
    code = F.col(code) if isinstance(code, str) else code
    return F.concat(country, F.lit("-"), code)
