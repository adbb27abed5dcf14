"""Queries over user-item interactions, ignoring rating values."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastelink.config import (
    CLASSIC,
    DEFAULT_SEED,
    NARROW_HASHES,
    TEXTBOOK,
    high_recall_banding,
)
from tastelink.operators import graph, jaccard, minhash, sketches
from tastelink.operators.copies import group_duplicate_sets
from tastelink.operators.neighbor_lists import top_k_jaccard_neighbors
from tastelink.operators.overlap import ITEMS, USERS
from tastelink.operators.pair_lists import ITEM_PAIR, reconcile_pairs
from tastelink.operators.ratings import has_ids
from tastelink.plans import inputs
from tastelink.scratch import materialize
from tastelink.sources.csv_files import read_lines
from tastelink.sources.tables import read_table, write_table
from tastelink.sources.text_export import write_similar_pairs

ALL_NARROW_BANDS = replace(CLASSIC.banding, bands=7)


def similar_items_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every item pair whose audiences have a Jaccard similarity of 0.5 or more."""
    return inputs.build_item_similarity_graph(spark, data_dir).pairs()


def similar_items_approx(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Find similar item pairs using MinHash LSH, with high recall and no false positives."""
    settings = replace(TEXTBOOK, banding=high_recall_banding(seed))
    return minhash.similar_items(inputs.read_interactions(spark, data_dir), settings)


def similar_users_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every user pair with two or more shared items and a Jaccard similarity of 0.5 or more."""
    user_graph = jaccard.similarity_graph(
        inputs.read_interactions(spark, data_dir), USERS, min_shared=2
    )
    return user_graph.pairs().drop("n_a", "n_b")


def similar_pairs_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all similar item pairs as sorted text and return the written lines."""
    pairs = materialize(similar_items_exact(spark, data_dir))
    path = write_similar_pairs(pairs, inputs.resolve_output_dir(spark, output_dir))
    return read_lines(spark, path).select(F.col("line_id").alias("line_no"), "line")


def more_like_this(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's top ten neighbours by Jaccard similarity, with no minimum threshold."""
    return top_k_jaccard_neighbors(inputs.read_interactions(spark, data_dir))


def identical_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the items that were rated by exactly the same users."""
    groups = group_duplicate_sets(
        materialize(ITEMS.sets(inputs.read_interactions(spark, data_dir)))
    )
    duplicates = groups.where(F.col("copies") > 1).select(
        "owner", "group_id", "copies", "n"
    )
    return duplicates.toDF("item_id", "group_id", "n_items", "n_users")


def item_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster items by the connected components of the item similarity graph."""
    return graph.assign_clusters(inputs.build_item_similarity_graph(spark, data_dir))


def similar_item_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the items within three hops of each item in the similarity graph."""
    return graph.reachable_neighbors(
        inputs.build_item_similarity_graph(spark, data_dir), max_hops=3
    )


def approx_neighborhood_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct users rated an item or any item similar to it."""
    return sketches.neighborhood_reach(
        inputs.build_item_similarity_graph(spark, data_dir)
    )


def minhash_signatures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every item's audience size and fixed 14-entry MinHash signature."""
    signatures = minhash.minhash_signatures(
        inputs.read_interactions(spark, data_dir), NARROW_HASHES
    )
    return write_table(
        signatures, inputs.resolve_output_dir(spark, output_dir), "signatures"
    )


def lsh_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and verify item pairs that collide in any of seven LSH bands of the wide hash family."""
    interactions = materialize(inputs.read_interactions(spark, data_dir))
    signatures = minhash.minhash_signatures(interactions, TEXTBOOK.banding.family)
    candidates = minhash.lsh_candidates(signatures, TEXTBOOK.banding)
    scored = jaccard.score_pairs(candidates, interactions)
    return scored.select(*ITEM_PAIR, "n_bands", "jaccard", "is_similar")


def lsh_bucket_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report LSH bucket size statistics for each band of the fixed signature."""
    signatures = minhash.minhash_signatures(
        inputs.read_interactions(spark, data_dir), NARROW_HASHES
    )
    return minhash.bucket_profile(signatures, ALL_NARROW_BANDS)


def lsh_recall_by_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure LSH recall using one to seven bands of the fixed signature."""
    return minhash.recall_by_bands(
        inputs.build_item_similarity_graph(spark, data_dir), ALL_NARROW_BANDS
    )


def score_listed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Jaccard similarity of each listed item pair."""
    interactions = materialize(inputs.read_interactions(spark, data_dir))
    return jaccard.score_pairs(inputs.listed_pairs(spark, data_dir), interactions)


def pair_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the pair list with the exact similar pairs: matched, missing or incorrect."""
    similar_pairs = similar_items_exact(spark, data_dir)
    reconciled = reconcile_pairs(similar_pairs, inputs.listed_pairs(spark, data_dir))
    return reconciled.select(*ITEM_PAIR, "status", "jaccard")


def jaccard_estimates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a theta sketch per item and estimate the listed pairs' Jaccard similarity from them."""
    ratings = read_table(spark, data_dir, "ratings").where(has_ids())
    resolved_dir = inputs.resolve_output_dir(spark, output_dir)
    item_sketches = write_table(
        sketches.audience_sketches(ratings), resolved_dir, "sketches"
    )
    return sketches.estimate_jaccard(
        inputs.listed_pairs(spark, data_dir), item_sketches
    )
