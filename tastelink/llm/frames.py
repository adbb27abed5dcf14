"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastelink.operators.graph import connected_components
from tastelink.operators.skew import lookup_join


def null_safe_lookup_join(
    df: DataFrame, lookup: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Run a skew-aware `lookup_join` with null-safe equality on key columns of any type."""
    join_keys = {"_hash": F.xxhash64(*on), "_key": F.struct(*on)}
    joined = lookup_join(
        df.withColumns(join_keys),
        lookup.withColumns(join_keys).drop(*on),
        list(join_keys),
        how,
    )
    return joined.drop(*join_keys)


def bounded_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Return up to `size` rows with the smallest hash of `key`, regardless of partitioning."""
    uniform_hash = F.shiftrightunsigned(F.xxhash64(key, F.lit("sample")), 11) / 2**53
    # Pre-filter to keep the final merge near `size` rows, regardless of the number of tasks.
    fraction = (size + 10 * math.sqrt(size) + 10) / max(df.count(), 1)
    return df.where(uniform_hash < fraction).orderBy(uniform_hash).limit(size)


def propagate_component_min(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Set each node's `least` to the minimum in its connected component, given `edges` (a, b)."""
    roots = connected_components(edges).hint("merge")
    labelled = lookup_join(nodes, roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    component_mins = labelled.groupBy("root").agg(F.min("least").alias("least"))
    return lookup_join(
        labelled.drop("least"), component_mins.hint("merge"), "root"
    ).drop("root")
