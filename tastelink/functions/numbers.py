"""Validation and comparison helpers for floating-point columns."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

WEIGHT_DECIMALS = 12
SCORE_DECIMALS = 9


def is_finite(value: Column) -> Column:
    """Return whether `value` is finite: false for null, NaN and positive or negative infinity."""
    return value.isNotNull() & (F.abs(value) < math.inf)


def rounded_sort_key(value: Column, decimals: int) -> Column:
    """Return a sort key that treats values equal to `decimals` decimal places as ties.

    Floating-point sums vary slightly with summation order, which must not affect rankings.
    """
    return F.rint(value * 10.0**decimals)


def clip(value: Column, low: float, high: float) -> Column:
    """Clip `value` to [low, high], preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
