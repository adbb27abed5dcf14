"""Sharding by jump consistent hashing (Lamping and Veach, 2014), using only column expressions.

A row's shard depends only on its key and the shard count, so no lookup table is needed. Adding a
shard moves a proportional share of rows to the new shard and leaves all other rows in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastelink.operators.skew import with_row_number

# The multiplier of the published algorithm's linear congruential generator.
MULTIPLIER = 2862933555777941757
LOW_32_MASK = 2**32 - 1
# A key needs about ln(shards) jumps. Exceeding this limit (probability < 1e-50) raises an error.
MAX_JUMPS = 128


def jump_hash(key: Column, n_shards: int) -> Column:
    """Return the shard for a 64-bit key, matching the published algorithm exactly."""
    if not 0 < n_shards < 2**31:
        raise ValueError("n_shards must be a positive 32-bit integer")

    def make_state(seed: Column, shard: Column, target: Column) -> Column:
        return F.struct(
            seed.alias("seed"), shard.alias("shard"), target.alias("target")
        )

    def jump(state: Column, _: Column) -> Column:
        stride = float(2**31) / (F.shiftrightunsigned(state.seed, 33) + 1)
        next_state = make_state(
            _next_seed(state.seed), state.target, F.floor((state.target + 1) * stride)
        )
        return F.when(state.target < n_shards, next_state).otherwise(state)

    def finish(state: Column) -> Column:
        failure = F.raise_error(f"a key made more than {MAX_JUMPS} jumps")
        return F.when(state.target >= n_shards, state.shard.cast("int")).otherwise(
            failure
        )

    zero = F.lit(0).cast("long")
    jumps = F.array_repeat(zero, min(n_shards, MAX_JUMPS))
    return F.aggregate(jumps, make_state(_next_seed(key), zero, zero), jump, finish)


def _next_seed(seed: Column) -> Column:
    """Compute (seed * MULTIPLIER + 1) mod 2**64 in 32-bit halves to avoid ANSI overflow errors."""
    multiplier_high = (MULTIPLIER + 2**31) >> 32
    multiplier_low = MULTIPLIER - (multiplier_high << 32)
    low = seed.bitwiseAND(LOW_32_MASK)
    high = F.shiftrightunsigned(seed, 32)
    product = low * multiplier_low + 1
    cross_terms = (high * multiplier_low).bitwiseAND(LOW_32_MASK) + (
        low * multiplier_high
    ).bitwiseAND(LOW_32_MASK)
    new_high = F.shiftleft(cross_terms + F.shiftright(product, 32), 32)
    return new_high.bitwiseOR(product.bitwiseAND(LOW_32_MASK))


def shard_for_key(key: Column | str, n_shards: int) -> Column:
    """Return the shard for a key of any type, including null keys."""
    return jump_hash(F.xxhash64(key), n_shards)


def assign_shards(df: DataFrame, n_shards: int, key: str = "doc_id") -> DataFrame:
    """Add `shard` and `slot`, a gapless zero-based row number within the shard, ordered by `key`.

    Row numbering for each shard is distributed across tasks. Null keys sort first. Rows with equal
    keys share a shard and get consecutive slots, ordered by content hash. Existing `shard` or
    `slot` columns are replaced and all others are preserved. Empty input gives empty output.
    """
    sharded = df.select(
        F.struct(
            *(F.col(f"`{name}`") for name in df.drop("shard", "slot").columns)
        ).alias("row"),
        F.col(key).alias("key"),
        shard_for_key(key, n_shards).alias("shard"),
    ).withColumn("content", F.xxhash64(F.col("row").cast("string")))
    numbered = with_row_number(sharded, ["shard"], ["key", "content"])
    return numbered.select("row.*", "shard", (F.col("position") - 1).alias("slot"))


def write_shards(df: DataFrame, path: str, n_shards: int, key: str = "doc_id") -> None:
    """Write a new Parquet dataset partitioned by shard, rebalanced for even file sizes."""
    sharded = df.withColumn("shard", shard_for_key(key, n_shards))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
