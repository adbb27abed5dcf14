"""Skew handling for sparse products with several hot keys (members shared by many owners).

A sparse product can skip pairing two owners on one common member, their anchor. With two or more
hot keys, nearly all pairs would still be generated. The hot keys are therefore removed from the
matrix and pivoted into per-owner `rider_*` columns. Owners are joined only on the remaining
members, and the pivoted columns add the hot keys' contribution to each sum. Pairs that share only
hot keys are omitted; the caller finds the top ones from the few distinct patterns in those columns.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastelink.operators.products import SparseProduct, multiply, with_null_anchors
from tastelink.operators.skew import lookup_join
from tastelink.scratch import materialize

MOST_RIDERS = 16
# A member is a hot key if its owners generate more than this many pairs per matrix cell.
PAIRS_PER_CELL = 256


@dataclass(frozen=True)
class HotKeySplit:
    """A matrix with its hot keys pivoted into separate columns.

    Attributes:
        sets: The full matrix as (`owner`, `member`, `rating`).
        columns: A mapping from each pivoted column name to its hot key.
        owners: One row per `owner`, with its `origin` and a nullable rating column per hot key.
    """

    sets: DataFrame
    columns: dict[str, int]
    owners: DataFrame

    @classmethod
    def find(cls, sets: DataFrame, origin: Column) -> HotKeySplit | None:
        """Split out the top `MOST_RIDERS` hot keys, or return None if anchors are sufficient."""
        counts = sets.groupBy("member").count()
        hot_keys = counts.where(
            F.col("count") > math.sqrt(PAIRS_PER_CELL * sets.count())
        )
        top_keys = (
            hot_keys.orderBy(F.desc("count"), "member").limit(MOST_RIDERS).collect()
        )
        if len(top_keys) < 2:
            return None
        columns = {f"rider_{i}": row.member for i, row in enumerate(top_keys)}
        ratings = [
            F.max(F.when(F.col("member") == member, F.col("rating"))).alias(name)
            for name, member in columns.items()
        ]
        owners = sets.groupBy("owner").agg(origin.alias("origin"), *ratings)
        return cls(sets, columns, materialize(owners))

    def product(self) -> SparseProduct:
        """Compute exact sums for all owner pairs that share a member other than the hot keys."""
        non_hot_rows = self.sets.where(~F.col("member").isin(*self.columns.values()))
        cells = with_null_anchors(
            materialize(lookup_join(non_hot_rows, self.owners, "owner"))
        )
        return multiply(cells, cells, riders=list(self.columns))

    def cells_of(self, owners: DataFrame) -> DataFrame:
        """Unpivot the hot-key ratings of the given `owners` rows into cells for multiplication."""
        ratings = F.posexplode(F.array(*self.columns)).alias("member", "rating")
        cells = owners.select("owner", "origin", ratings).dropna(subset="rating")
        return with_null_anchors(
            materialize(cells.withColumn("member", cells.member.cast("long")))
        )
