"""Ratios and output casts for measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxledger.functions.text import _col


def to_double(c: str | Column) -> Column:
    return _col(c).cast("double")


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as double; null when either side is null or the divisor is 0."""
    n, d = to_double(num), to_double(den)
    return F.when(d.isNotNull() & (d != 0), n / d)
