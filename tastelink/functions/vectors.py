"""Arithmetic on fixed-length vectors stored as arrays of doubles.

Expressions are unrolled over the vector's length so that they stay in whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left: str, right: str, length: int) -> Column:
    """Return the dot product of two vector columns."""
    return F.expr(" + ".join(f"{left}[{i}] * {right}[{i}]" for i in range(length)))


def unit_vector(vector: str, length: int) -> Column:
    """L2-normalize a vector column, leaving zero vectors unchanged."""
    norm = F.sqrt(dot(vector, vector, length))
    return F.when(norm > 0, F.transform(vector, lambda x: x / norm)).otherwise(
        F.col(vector)
    )


def vector_sum(vector: str, length: int, weight: str = "1") -> Column:
    """Aggregate vectors into their element-wise weighted sum."""
    return F.expr(
        f"array({', '.join(f'sum({weight} * {vector}[{i}])' for i in range(length))})"
    )


def outer_product_sum(vector: str, length: int) -> Column:
    """Sum each vector's outer product with itself; return the upper triangle in row-major order."""
    sums = (
        f"sum({vector}[{i}] * {vector}[{j}])"
        for i in range(length)
        for j in range(i, length)
    )
    return F.expr(f"array({', '.join(sums)})")
