"""Closed-form Jaccard similarity and rating correlation, computed from counts and sums."""

from __future__ import annotations

from collections.abc import Mapping
from typing import TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Values = TypeVar("Values", Column, np.ndarray)

# Sums of half-star ratings are exact. On other scales, a difference between two sums within this
# relative tolerance is floating-point error and is treated as zero.
ROUNDING_TOLERANCE = 1e-14


def jaccard_from_counts(n_shared: Column, n_a: Column, n_b: Column) -> Column:
    """Return intersection over union, or null if both sets are empty."""
    return F.try_divide(n_shared, n_a + n_b - n_shared)


def jaccard(a: Column, b: Column) -> Column:
    """Return the Jaccard similarity of two arrays, which must not contain duplicates."""
    return jaccard_from_counts(F.size(F.array_intersect(a, b)), F.size(a), F.size(b))


def rating_origin() -> Column:
    """Return an aggregate for the value closest to zero within an owner's rating range.

    This origin is subtracted before summing to avoid precision loss on scales with a large offset.
    """
    return F.greatest(F.min("rating"), F.least(F.max("rating"), F.lit(0.0)))


def moment_terms(a: Values, b: Values) -> dict[str, Values]:
    """Return one co-rating's contribution to each sum needed to compute a correlation."""
    return {"sum_a": a, "sum_b": b, "sum_aa": a * a, "sum_bb": b * b, "sum_ab": a * b}


def moment_sums(a: Column, b: Column) -> list[Column]:
    """Return aggregates for `n_shared` and the sums of `moment_terms` over a pair's co-ratings."""
    sums = [F.sum(term).alias(name) for name, term in moment_terms(a, b).items()]
    return [F.count("*").alias("n_shared"), *sums]


def with_correlations(sums: DataFrame) -> DataFrame:
    """Add `pearson` and the directed `weight_a` and `weight_b` to rows of `moment_sums`.

    `origin_gap` is the origin of side `a` minus that of `b`. Rows with zero variance on either side
    or zero covariance are dropped. A directed weight centres both sides on the named side's mean.
    This leaves the covariance unchanged and adds the squared difference between the means to the
    other side's variance.
    """
    return (
        sums.selectExpr(
            "*",
            "n_shared * sum_ab - sum_a * sum_b AS covariance",
            "n_shared * sum_aa - sum_a * sum_a AS variance_a",
            "n_shared * sum_bb - sum_b * sum_b AS variance_b",
            "pow(sum_a - sum_b + n_shared * origin_gap, 2) AS squared_gap",
            f"n_shared * {ROUNDING_TOLERANCE} AS residue",
        )
        .where(
            "variance_a > residue * sum_aa AND variance_b > residue * sum_bb"
            " AND abs(covariance) > residue * sqrt(sum_aa) * sqrt(sum_bb)"
            " AND NOT isnan(variance_a + variance_b + covariance)"
        )
        .selectExpr(
            *sums.columns,
            f"{_correlation_sql('variance_a', 'variance_b')} AS pearson",
            f"{_correlation_sql('variance_a', '(variance_b + squared_gap)')} AS weight_a",
            f"{_correlation_sql('variance_b', '(variance_a + squared_gap)')} AS weight_b",
        )
    )


def _correlation_sql(x: str, y: str) -> str:
    """Build the SQL expression for a correlation, given the variances `x` and `y`.

    Uses sqrt(x * y) so that a perfect correlation is exactly 1, falling back to sqrt(x) * sqrt(y)
    when the product could overflow or underflow.
    """
    in_range = f"{x} * {y} BETWEEN 1e-300 AND 1e300"
    return f"try_divide(covariance, if({in_range}, sqrt({x} * {y}), sqrt({x}) * sqrt({y})))"


def correlation_array(sums: Mapping[str, np.ndarray], directed: bool) -> np.ndarray:
    """Compute `pearson`, or `weight_a` if `directed`, for in-task pruning; NaN where undefined."""
    n = sums["n_shared"]
    sum_a = sums["sum_a"]
    sum_b = sums["sum_b"]
    sum_aa, sum_bb = sums["sum_aa"], sums["sum_bb"]
    covariance = n * sums["sum_ab"] - sum_a * sum_b
    variance_a = n * sum_aa - sum_a * sum_a
    variance_b = n * sum_bb - sum_b * sum_b
    tolerance = n * ROUNDING_TOLERANCE
    is_defined = (variance_a > tolerance * sum_aa) & (variance_b > tolerance * sum_bb)
    is_defined &= np.abs(covariance) > tolerance * np.sqrt(sum_aa) * np.sqrt(sum_bb)
    if directed:
        variance_b += (sum_a - sum_b + n * sums["origin_gap"]) ** 2
    return np.where(
        is_defined, covariance / np.sqrt(variance_a) / np.sqrt(variance_b), np.nan
    )
