"""Build the user-item matrix from raw ratings and split it into training and test sets.

A *cell* is the deduplicated rating for a user-item pair. A *request* is a user-item pair whose
rating is to be predicted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastelink.config import DEFAULT_SEED
from tastelink.functions.hashing import uniform_hash
from tastelink.functions.numbers import is_finite
from tastelink.operators.reports import sum_or_zero
from tastelink.operators.skew import lookup_join
from tastelink.scratch import materialize

PAIR = ["user_id", "item_id"]


def has_ids() -> Column:
    """Return a condition that is true when both `user_id` and `item_id` are non-null."""
    return F.col("user_id").isNotNull() & F.col("item_id").isNotNull()


def is_usable() -> Column:
    """Return a condition for rows with both ids and a finite rating. No rating scale is assumed."""
    return has_ids() & is_finite(F.col("rating"))


def unusable_rows(ratings: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with a `reason` column."""
    reason = F.when(has_ids(), "bad_rating").otherwise("null_id")
    return ratings.where(~is_usable()).withColumn("reason", reason)


def to_cells(ratings: DataFrame) -> DataFrame:
    """Deduplicate to the latest valid rating per pair, counting its valid rows in `n_rows`.

    Null timestamps sort as oldest. Timestamp ties are resolved by keeping the higher rating.
    """
    return (
        ratings.where(is_usable())
        .groupBy(*PAIR)
        .agg(
            F.max(F.struct("rated_at", "rating")).alias("latest"),
            F.count("*").alias("n_rows"),
        )
        .select(*PAIR, "latest.rating", "latest.rated_at", "n_rows")
    )


def to_interactions(df: DataFrame) -> DataFrame:
    """Return the distinct user-item pairs with non-null ids, regardless of rating."""
    return df.where(has_ids()).select(*PAIR).distinct()


def mean_ratings(cells: DataFrame, key: str) -> DataFrame:
    """Compute `n_ratings` and `mean_rating`, grouped by `key`."""
    return cells.groupBy(key).agg(
        F.count("*").alias("n_ratings"), F.avg("rating").alias("mean_rating")
    )


def user_means(cells: DataFrame) -> DataFrame:
    """Compute `n_ratings` and `mean_rating` per user. The mean is the fallback prediction."""
    return mean_ratings(cells, "user_id")


def rating_counts(cells: DataFrame) -> DataFrame:
    """Compute `n_ratings` for every user and item in a single pass, keyed by (`kind`, `id`)."""
    ids = cells.select(F.col("user_id").alias("user"), F.col("item_id").alias("item"))
    return (
        ids.unpivot([], ["user", "item"], "kind", "id")
        .groupBy("kind", "id")
        .agg(F.count("*").alias("n_ratings"))
    )


def audit(ratings: DataFrame) -> DataFrame:
    """Return a one-row data quality report: invalid rows, duplicates, matrix shape and skew."""
    valid_rating = F.when(is_usable(), F.col("rating"))
    pair_stats = materialize(
        ratings.groupBy(*PAIR).agg(
            F.count("*").alias("n_rows"),
            F.count(valid_rating).alias("n_usable"),
            (F.min(valid_rating) != F.max(valid_rating)).alias("conflicts"),
            F.max(F.when(is_usable(), F.struct("rated_at", "rating")))["rating"].alias(
                "rating"
            ),
        )
    )
    is_cell = F.col("n_usable") > 0
    is_user = F.col("kind") == "user"
    is_item = F.col("kind") == "item"
    stats = pair_stats.unionByName(
        rating_counts(pair_stats.where(is_cell)), allowMissingColumns=True
    )
    return stats.agg(
        sum_or_zero(F.col("n_rows")).alias("n_rows"),
        sum_or_zero(F.when(~has_ids(), F.col("n_rows"))).alias("n_null_id"),
        sum_or_zero(F.when(has_ids(), F.col("n_rows") - F.col("n_usable"))).alias(
            "n_bad_rating"
        ),
        F.count_if(is_cell).alias("n_cells"),
        sum_or_zero(F.when(is_cell, F.col("n_usable") - 1)).alias("n_surplus"),
        F.count_if("conflicts").alias("n_conflicts"),
        F.count_if(is_user).alias("n_users"),
        F.count_if(is_item).alias("n_items"),
        F.max(F.when(is_user, F.col("n_ratings"))).alias("max_user_cells"),
        F.max(F.when(is_item, F.col("n_ratings"))).alias("max_item_cells"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )


@dataclass(frozen=True)
class Holdout:
    """A train/test split stored as one table of (`user_id`, `item_id`, `rating`, `requested`)."""

    pairs: DataFrame

    @classmethod
    def where(cls, cells: DataFrame, condition: Column) -> Holdout:
        """Hold out the cells that match `condition`."""
        return cls(cells.select(*PAIR, "rating", condition.alias("requested")))

    @property
    def train(self) -> DataFrame:
        """The training set: all cells that are not held out."""
        return self.pairs.where(~F.col("requested")).select(*PAIR, "rating")

    @property
    def test(self) -> DataFrame:
        """The test set: requests with their actual rating, which is null for unrated pairs."""
        return self.pairs.where("requested").select(*PAIR, "rating")

    @property
    def requests(self) -> DataFrame:
        """The test pairs without their ratings, so that labels cannot leak to a predictor."""
        return self.test.select(*PAIR)

    def roles(self) -> DataFrame:
        """Label every pair with its `role`: train, test or unrated."""
        role = (
            F.when(~F.col("requested"), "train")
            .when(F.col("rating").isNotNull(), "test")
            .otherwise("unrated")
        )
        return self.pairs.select(*PAIR, "rating", role.alias("role"))


def holdout(cells: DataFrame, requests: DataFrame) -> Holdout:
    """Hold out the requested pairs. Requests may contain duplicates or null ids."""
    requested = to_interactions(requests).withColumn("requested", F.lit(True))
    pairs = cells.select(*PAIR, "rating").join(requested, PAIR, "full")
    return Holdout(materialize(pairs.fillna({"requested": False})))


def holdout_latest_ratings(cells: DataFrame) -> Holdout:
    """Hold out the latest rating of each user with two or more; the larger item id breaks ties."""
    # Both reads of `cells` reuse the deduplication shuffle, so timestamps need not be materialized.
    latest = F.max(F.struct("rated_at", "item_id"))["item_id"]
    per_user = cells.groupBy("user_id").agg(
        F.when(F.count("*") > 1, latest).alias("latest_item")
    )
    joined = lookup_join(cells, per_user, "user_id")
    split = Holdout.where(joined, F.col("item_id").eqNullSafe(F.col("latest_item")))
    return Holdout(materialize(split.pairs))


def assign_fold(n_folds: int) -> Column:
    """Assign fold (user + item) mod `n_folds`, which spreads each user and item across folds."""
    return ((F.pmod("user_id", n_folds) + F.pmod("item_id", n_folds)) % n_folds).cast(
        "int"
    )


def sample_cells(
    cells: DataFrame, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample each cell with probability `fraction`, deterministically from its ids and `seed`."""
    return cells.where(uniform_hash(seed, *PAIR) < fraction)
