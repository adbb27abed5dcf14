"""Load-balanced partition assignment that co-locates owners that read the same data."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastelink.operators.skew import lookup_join

# Owners with the same locality key are split into groups; at least this many fit in a partition.
GROUPS_PER_PARTITION = 6
PARTITIONS_PER_BLOCK = 8


def assign_partitions(
    owners: DataFrame, total_work: int, n_partitions: int
) -> DataFrame:
    """Assign each `owner` a partition id, `place`.

    Each locality key (`home`) gets partitions in proportion to its owners' `work`. Hashing directly
    into many partitions would give the largest several times its share. The hash therefore only
    maps a group (`party`) to a small block of partitions (`district`), which are then filled
    evenly by cumulative work.
    """
    group_size = max(total_work // (n_partitions * GROUPS_PER_PARTITION), 1)
    n_groups = F.expr(f"sum(work) DIV {group_size} + 1 AS n_parties")
    split_keys = owners.groupBy("home").agg(n_groups).where("n_parties > 1")
    n_blocks = math.ceil(n_partitions / PARTITIONS_PER_BLOCK)
    block_window = Window.partitionBy("district")
    running_window = block_window.orderBy(F.xxhash64("home"), "party")
    block_size = f"({n_partitions - 1} - district) DIV {n_blocks} + 1"
    offset = f"greatest(work_so_far - 1, 0) * ({block_size}) DIV greatest(all_work, 1)"
    return (
        lookup_join(owners, split_keys, "home", "left")
        .withColumn("party", F.expr("pmod(xxhash64(owner), coalesce(n_parties, 1))"))
        .withColumn("district", F.expr(f"pmod(hash(home) + party, {n_blocks})"))
        .withColumn("work_so_far", F.sum("work").over(running_window))
        .withColumn("all_work", F.sum("work").over(block_window))
        .selectExpr(
            *owners.columns, f"int(district + {n_blocks} * ({offset})) AS place"
        )
    )
