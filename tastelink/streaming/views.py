"""Materialized views over the rating ledger, refreshed incrementally with each batch.

Each view recomputes potentially affected rows from the current ratings instead of adding and
subtracting deltas, so updated and withdrawn ratings do not accumulate floating-point error.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastelink.config import SIMILARITY_THRESHOLD, AlsSettings
from tastelink.operators.als import FACTOR_SCHEMA, FactorModel, fit_als
from tastelink.operators.correlation import item_similarity, pair_similarity
from tastelink.operators.half_step import RatingBlocks, starting_vectors
from tastelink.operators.jaccard import similarity_graph
from tastelink.operators.overlap import ITEMS, USERS, join_both_sides
from tastelink.operators.pair_lists import ITEM_PAIR
from tastelink.operators.ratings import PAIR, rating_counts, user_means
from tastelink.operators.reports import sum_or_zero
from tastelink.operators.skew import lookup_join, filter_by_keys, tiled_join
from tastelink.scratch import materialize
from tastelink.sources.versioned import UpsertTable
from tastelink.streaming.ledger import RatingLedger, Revision

REFRESH_SETTINGS = AlsSettings(iterations=2)
# Above this many raters, an item's candidates are selected by rating count, not by shared users.
POPULAR_ITEM = 10_000
# With at least this many changes, it is worth checking whether a batch affects most ratings.
LARGE_BATCH = 20_000


class LedgerView(ABC):
    """A materialized view versioned with the same batch IDs as its source ledger."""

    name: ClassVar[str]
    schema: ClassVar[str]
    keys: ClassVar[list[str]]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = UpsertTable(
            spark, f"{folder}/views/{self.name}", self.schema, self.keys
        )

    def follow(self, ledger: RatingLedger) -> None:
        """Apply any unprocessed ledger batches. A new view is computed from scratch."""
        ledger.update(self.table, self.compute, partial(self.recompute, ledger))

    @abstractmethod
    def compute(self, ratings: DataFrame) -> DataFrame:
        """Compute the full view from `ratings`."""

    @abstractmethod
    def recompute(self, ledger: RatingLedger, changes: DataFrame) -> Revision:
        """Return the rows to upsert and the keys they replace, given the changed ratings."""


class UserMeans(LedgerView):
    """Count and mean of each user's current ratings."""

    name = "user_means"
    schema = "user_id long, n_ratings long, mean_rating double"
    keys = ["user_id"]

    def compute(self, ratings: DataFrame) -> DataFrame:
        return user_means(ratings)

    def recompute(self, ledger: RatingLedger, changes: DataFrame) -> Revision:
        users = changes.select("user_id").distinct()
        return self.compute(ledger.of_users(users)), users


class SimilarPairs(LedgerView):
    """All item pairs whose current sets of raters meet a Jaccard similarity threshold."""

    name = "similar_pairs"
    schema = "item_a long, item_b long, n_shared long, jaccard double"
    keys = ITEM_PAIR

    def __init__(
        self, spark: SparkSession, folder: str, threshold: float = SIMILARITY_THRESHOLD
    ) -> None:
        super().__init__(spark, folder)
        self.threshold = threshold

    def compute(self, ratings: DataFrame) -> DataFrame:
        return similarity_graph(ratings, threshold=self.threshold).pairs()

    def recompute(self, ledger: RatingLedger, changes: DataFrame) -> Revision:
        rater_changes = changes.where("rating IS NULL OR previous_rating IS NULL")
        item_counts = ledger.item_sizes()
        affected = materialize(
            rater_changes.groupBy("item_id")
            .agg(F.count("rating").alias("n_joined"))
            .join(item_counts.lookup(rater_changes), "item_id", "left")
            .selectExpr("item_id", "zeroifnull(n) - n_joined AS n_stayed")
        )

        def filter_affected_pairs(pairs: DataFrame) -> DataFrame:
            flagged = join_both_sides(
                ITEMS.unnamed(pairs), affected.toDF("owner", "moved"), "left"
            )
            return ITEMS.named(flagged.where("coalesce(moved_a, moved_b) IS NOT NULL"))

        if rater_changes.count() >= LARGE_BATCH and self._hold_most_ratings(
            affected, item_counts
        ):
            ratings = ledger.current()
            stored_pairs = self.table.read()
        else:
            ratings, stored_pairs = self._surroundings(ledger, rater_changes, affected)
        return filter_affected_pairs(self.compute(ratings)), filter_affected_pairs(
            stored_pairs
        )

    @staticmethod
    def _hold_most_ratings(affected: DataFrame, item_counts: UpsertTable) -> bool:
        """Return whether affected items have most ratings, making a full recompute cheaper."""
        (n_affected_ratings,) = affected.agg(sum_or_zero(F.col("n_stayed"))).first()
        (n_ratings,) = item_counts.read().agg(sum_or_zero(F.col("n"))).first()
        return 2 * n_affected_ratings > n_ratings

    def _surroundings(
        self, ledger: RatingLedger, rater_changes: DataFrame, affected: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the ratings and stored pairs of items that may be similar to an affected item."""
        item_counts = ledger.item_sizes()
        tail_items = affected.where(f"n_stayed <= {POPULAR_ITEM}")
        users = (
            ledger.of_items(tail_items)
            .select("user_id")
            .union(rater_changes.select("user_id"))
        )
        histories = materialize(ledger.of_users(users))
        with_counts = lookup_join(histories, item_counts.lookup(histories), "item_id")
        candidates = self._possible_partners(with_counts, tail_items).select("item_id")
        related = histories.select("item_id").union(affected.select("item_id"))

        min_count = (
            affected.where(f"n_stayed > {POPULAR_ITEM}")
            .agg(F.min("n_stayed"))
            .first()[0]
        )
        if min_count:
            popular = (
                item_counts.read()
                .where(F.col("n") / min_count >= self.threshold)
                .drop("n")
            )
            candidates = candidates.union(popular)
            related = related.union(popular)
        return ledger.of_items(candidates), self.table.lookup(related.toDF("item_a"))

    def _possible_partners(
        self, with_counts: DataFrame, affected: DataFrame
    ) -> DataFrame:
        """Find candidates with enough users who rated an affected item within the size bound."""
        affected_ratings = filter_by_keys(with_counts, "item_id", affected)
        min_counts = affected_ratings.groupBy("user_id").agg(F.min("n").alias("least"))
        return (
            lookup_join(with_counts, min_counts, "user_id")
            .where(F.col("n") / F.col("least") >= self.threshold)
            .groupBy("item_id", "n")
            .count()
            .where(F.col("count") / F.col("n") >= self.threshold)
        )

    def differences(self) -> DataFrame:
        """Return pairs added, removed or rescored by the last batch, with old and new scores."""
        prev_batch_id = self.table.last_batch() - 1
        before = F.col("jaccard_before")
        after = F.col("jaccard_after")
        previous = self.table.read(prev_batch_id).withColumnRenamed(
            "jaccard", "jaccard_before"
        )
        changes = self.table.changes(prev_batch_id).withColumnRenamed(
            "jaccard", "jaccard_after"
        )
        change_type = F.when(before.isNull(), "added").when(after.isNull(), "removed")
        return (
            changes.join(previous, ITEM_PAIR, "left")
            .where(~before.eqNullSafe(after))
            .select(
                *ITEM_PAIR,
                change_type.otherwise("rescored").alias("change"),
                before,
                after,
            )
        )


class ItemWeights(LedgerView):
    """The Pearson correlation of every correlated item pair."""

    name = "item_weights"
    schema = "item_a long, item_b long, n_shared long, weight double"
    keys = ITEM_PAIR

    def compute(self, ratings: DataFrame) -> DataFrame:
        return item_similarity(materialize(ratings)).withColumnRenamed(
            "pearson", "weight"
        )

    def recompute(self, ledger: RatingLedger, changes: DataFrame) -> Revision:
        # A weight changes only if a user with a changed rating has, or just had, both items rated.
        affected = changes.select(*PAIR).distinct()
        histories = materialize(
            ledger.of_users(changes).select(*PAIR).union(affected).distinct()
        )
        pairs = materialize(
            tiled_join(affected, histories.toDF("user_id", "other"), "user_id")
            .where("item_id <> other")
            .selectExpr(
                "least(item_id, other) AS item_a", "greatest(item_id, other) AS item_b"
            )
            .distinct()
        )
        weights = pair_similarity(materialize(ledger.of_items(histories)), ITEMS, pairs)
        stale = self.table.lookup(pairs).join(pairs, ITEM_PAIR, "left_semi")
        return weights.withColumnRenamed("pearson", "weight"), stale


class Factors(LedgerView):
    """An ALS factor model that refits the users and items affected by each batch.

    Refitting warm-starts from the published vectors, and every step lowers the training objective.
    """

    name = "factors"
    schema = FACTOR_SCHEMA
    keys = ["id", "kind"]

    def __init__(
        self, spark: SparkSession, folder: str, settings: AlsSettings = REFRESH_SETTINGS
    ) -> None:
        super().__init__(spark, folder)
        self.settings = settings

    def model(self) -> FactorModel:
        """Return the latest published model."""
        return FactorModel.from_table(self.table.read(), self.settings)

    def compute(self, ratings: DataFrame) -> DataFrame:
        return fit_als(ratings, self.settings).table()

    def recompute(self, ledger: RatingLedger, changes: DataFrame) -> Revision:
        def upsert(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
            unmatched = target.join(source, key, "left_anti")
            return source.select(key, "factors").union(unmatched.select(key, "factors"))

        item_ratings = materialize(ledger.of_items(changes))
        user_ratings = materialize(ledger.of_users(changes))
        ids = (
            item_ratings.select("user_id")
            .union(user_ratings.select("item_id"))
            .toDF("id")
        )
        published = FactorModel.from_table(
            materialize(self.table.lookup(ids)), self.settings
        )
        by_item = RatingBlocks(item_ratings, (ITEMS,))
        by_user = RatingBlocks(user_ratings, (USERS,))
        all_users = upsert(
            published.users, starting_vectors(changes, self.settings), "user_id"
        )
        for _ in range(self.settings.iterations):
            items = by_item.refit(ITEMS, all_users, self.settings)
            users = by_user.refit(
                USERS, upsert(items, published.items, "item_id"), self.settings
            )
            all_users = upsert(users, published.users, "user_id")
        return FactorModel(users, items, self.settings).table(), rating_counts(changes)
