"""Skew-resistant joins and rankings that keep tasks balanced when the data has hot keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastelink.scratch import materialize
from tastelink.session import require_skew_join_enabled

TILE_SIDE = 1024
MAX_TILES_PER_SIDE = 4096
ROWS_PER_TASK = 2_000_000
MAX_TASKS = 500_000


def lookup_join(
    rows: DataFrame, table: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join on an id that may be skewed in `rows`, splitting hot keys across tasks.

    Adaptive query execution (AQE) splits a skewed join partition only if each side has its own
    shuffle and no downstream operator reuses the join's partitioning. Neither condition holds for
    the common `rows.join(rows.groupBy(key).agg(...), key).groupBy(key, ...)` pattern. Joining on a
    temporary copy of the join key satisfies both. Spark still broadcasts `table` if it is small.
    Raises an error if skew join handling is disabled in the session.
    """
    require_skew_join_enabled(rows.sparkSession)
    key, *other_keys = [on] if isinstance(on, str) else on
    key_copy = f"`{key}` ^ 0Y AS _lookup"
    keyed_table = table.selectExpr(f"* EXCEPT (`{key}`)", key_copy)
    joined = rows.selectExpr("*", key_copy).join(
        keyed_table, ["_lookup", *other_keys], how
    )
    # Restore the join key from its copy to avoid shuffling both columns.
    return joined.withColumn(key, F.expr("_lookup ^ 0Y")).drop("_lookup")


def filter_by_keys(rows: DataFrame, key: str, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose `key` appears in `keys_df`, using a left semi join."""
    return lookup_join(rows, keys_df.select(key).distinct(), key, "left_semi")


def cluster_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Partition rows by `key`, allowing oversized partitions to be split."""
    return rows.hint("rebalance", key)


def tiled_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Run a many-to-many inner join, balancing tasks by output size rather than input size.

    The task count scales with the estimated output, and hot keys are salted into a grid of tiles
    that are distributed across tasks. Both inputs are read more than once.
    """
    tagged_keys = left.selectExpr(key, "1 AS of_left", "0 AS of_right").union(
        right.selectExpr(key, "0", "1")
    )
    counts = (
        tagged_keys.groupBy(key)
        .sum("of_left", "of_right")
        .toDF(key, "n_left", "n_right")
    )
    is_hot_key = f"greatest(n_left, n_right) > {TILE_SIDE}"
    estimated_rows, n_hot_keys = counts.selectExpr(
        "sum((n_left + 1D) * (n_right + 1D))", f"count_if({is_hot_key})"
    ).first()

    join_keys = [key]
    if n_hot_keys:
        grid = materialize(
            counts.where(is_hot_key).select(
                key,
                _n_tiles("n_left").alias("_row"),
                _n_tiles("n_right").alias("_column"),
            )
        )
        left = _salt_and_replicate(left, grid, key, pick="_row", repeat="_column")
        right = _salt_and_replicate(right, grid, key, pick="_column", repeat="_row")
        join_keys += ["_row", "_column"]

    n_partitions = estimate_task_count(left.sparkSession, estimated_rows or 0)
    right = right.repartition(n_partitions, *join_keys).hint("merge")
    return (
        left.repartition(n_partitions, *join_keys)
        .join(right, join_keys)
        .drop("_row", "_column")
    )


def estimate_task_count(spark: SparkSession, n_rows: float) -> int:
    """Estimate the number of tasks for a stage that produces about `n_rows` rows."""
    cores = spark.sparkContext.defaultParallelism
    return min(max(cores, math.ceil(n_rows / ROWS_PER_TASK)), MAX_TASKS)


def _n_tiles(count_col: str) -> Column:
    return F.least(F.floor(F.col(count_col) / TILE_SIDE) + 1, F.lit(MAX_TILES_PER_SIDE))


def _salt_and_replicate(
    rows: DataFrame, grid: DataFrame, key: str, pick: str, repeat: str
) -> DataFrame:
    """Salt each row by its hash along the `pick` dimension and replicate it along `repeat`."""
    return (
        lookup_join(rows, grid, key, "left")
        .fillna(1, [pick, repeat])
        .withColumn(pick, F.pmod(F.xxhash64(*rows.columns), F.col(pick)))
        .withColumn(repeat, F.explode(F.sequence(F.lit(0), F.col(repeat) - 1)))
    )


def top_k(
    rows: DataFrame, group: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with a 1-based `rank`.

    Each task limits its part of a group to `k` rows before the shuffle, so a large group never
    ends up in one partition. Spark does this automatically for `k` up to
    `windowGroupLimitThreshold`; above that, groups are salted.
    """
    conf = rows.sparkSession.conf
    if k > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = F.pmod(F.xxhash64(*rows.columns), MAX_TILES_PER_SIDE)
        rows = _rank_and_limit(rows, [*group, salt], order_by, k)
    return _rank_and_limit(rows, group, order_by, k)


def _rank_and_limit(
    rows: DataFrame, group: Sequence[Column | str], order_by: Sequence[Column], k: int
) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    return rows.withColumn("rank", rank).where(F.col("rank") <= k)


def with_row_number(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    name: str = "position",
) -> DataFrame:
    """Add a 1-based row number per group, range partitioning large groups across tasks."""
    sorted_runs = (
        rows.repartitionByRange(*group, *order_by)
        .sortWithinPartitions(*group, *order_by)
        .withColumn("_run", F.spark_partition_id())
    )
    return number_sorted_runs(sorted_runs, group, ["_run"], name).drop("_run")


def number_sorted_runs(
    rows: DataFrame, group: Sequence[str], run: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number per group to input that is already in sorted, task-sized runs.

    Rows with equal `group` and `run` values must be contiguous and sorted within one partition.
    The window function processes only one row per run.
    """
    keys = [*group, *run]
    indexed = materialize(rows.withColumn(name, F.monotonically_increasing_id()))
    cumulative_count = F.sum("_rows").over(Window.partitionBy(*group).orderBy(*run))
    offsets = (
        indexed.groupBy(*keys)
        .agg(F.count("*").alias("_rows"), F.max(name).alias("_last"))
        .select(*keys, (cumulative_count - F.col("_last")).alias("_shift"))
    )
    row_number = (F.col(name) + F.col("_shift")).alias(name)
    return indexed.join(offsets, keys).select(*rows.columns, row_number)
