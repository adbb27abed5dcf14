"""MinHash signatures and banded locality-sensitive hashing (LSH) over each item's user set."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastelink.config import TEXTBOOK, Settings
from tastelink.functions.hashing import (
    Banding,
    HashFamily,
    band_keys,
    first_shared_band,
    minhash,
)
from tastelink.operators.jaccard import (
    SimilarityGraph,
    prefix_candidates,
    similarity_graph,
)
from tastelink.operators.overlap import (
    ITEMS,
    join_both_sides,
    canonicalize_pairs,
    rename_for_side,
)
from tastelink.operators.reports import sum_or_zero, pad_group_keys
from tastelink.operators.skew import lookup_join, tiled_join
from tastelink.scratch import materialize

LARGEST_PAIRED_BUCKET = 128
FEWEST_USEFUL_BUCKETS = 2**30


def minhash_signatures(interactions: DataFrame, family: HashFamily) -> DataFrame:
    """Compute each item's `n_users` and `signature` in a single map-side aggregation."""
    return interactions.groupBy("item_id").agg(
        F.count("*").alias("n_users"),
        minhash(F.col("user_id"), family).alias("signature"),
    )


def band_entries(signatures: DataFrame, banding: Banding) -> DataFrame:
    """Explode each signature into one row per 1-based `band`, with its `values` and `bucket` id."""
    bands = F.posexplode(band_keys(F.col("signature"), banding)).alias("band", "values")
    return (
        signatures.select("*", bands)
        .withColumns(
            {"band": F.col("band") + 1, "bucket": F.xxhash64("band", "values")}
        )
        .drop("signature")
    )


def _bucket_pairs(entries: DataFrame) -> DataFrame:
    """Return pairs `a` < `b`, with one row per matching band."""
    pairs = tiled_join(
        rename_for_side(entries, "a", "bucket"),
        rename_for_side(entries, "b", "bucket"),
        "bucket",
    )
    # Use a single condition so that Spark does not extract the equalities as extra join keys.
    is_collision = (F.col("band_a") != F.col("band_b")) | (
        F.col("values_a") != F.col("values_b")
    )
    return pairs.where(F.when(is_collision, False).otherwise(F.col("a") < F.col("b")))


def lsh_candidates(signatures: DataFrame, banding: Banding) -> DataFrame:
    """Return all item pairs that match on a full band, with the matching band count `n_bands`.

    Output size depends on the bucket sizes; use `bucket_profile` to estimate it in advance.
    `similar_items` does not build this candidate list.
    """
    entries = band_entries(
        signatures.select(F.col("item_id").alias("owner"), "signature"), banding
    )
    pairs = _bucket_pairs(materialize(entries))
    return ITEMS.named(
        pairs.groupBy("a", "b").agg(F.count("*").cast("int").alias("n_bands"))
    )


def similar_items(interactions: DataFrame, settings: Settings = TEXTBOOK) -> DataFrame:
    """Return the item pairs that match on a band and whose exact `jaccard` meets the threshold."""
    return (
        lsh_graph(interactions, settings).pairs().select("item_a", "item_b", "jaccard")
    )


def lsh_graph(
    interactions: DataFrame, settings: Settings, min_shared: int = 1
) -> SimilarityGraph:
    """Build the graph for `similar_items`, with one node per group of identical user sets."""
    search = partial(_banded_candidates, settings=settings, min_shared=min_shared)
    return similarity_graph(interactions, ITEMS, settings.threshold, min_shared, search)


def _banded_candidates(
    sets: DataFrame, owners: DataFrame, settings: Settings, min_shared: int
) -> DataFrame:
    """Find the pairs that share a bucket, pruning some that cannot meet the threshold.

    Small buckets are self-joined. A highly active user can put a large fraction of all items in one
    bucket, and with a small hash range every bucket grows with the catalog. Items in such buckets
    go through the exact prefix search and are then checked for a matching band. This yields the
    same similar pairs without a quadratic self-join on large buckets.
    """
    banding = settings.banding
    threshold = settings.threshold
    signature = minhash(F.col("member"), banding.family).alias("signature")
    signatures = sets.groupBy("owner").agg(signature)

    def search_by_prefix(skewed_owners: DataFrame) -> DataFrame:
        prefix_pairs = prefix_candidates(sets, skewed_owners, threshold, min_shared)
        band = first_shared_band(F.col("signature_a"), F.col("signature_b"), banding)
        with_signatures = join_both_sides(
            prefix_pairs,
            materialize(signatures.join(skewed_owners, "owner", "left_semi")),
        )
        return with_signatures.where(band.isNotNull()).select(*prefix_pairs.columns)

    if banding.buckets_per_band < FEWEST_USEFUL_BUCKETS:
        return search_by_prefix(owners)

    # The bucket id is a hash of the band and its values, so those columns need not be shuffled.
    entries = band_entries(owners.join(signatures, "owner"), banding).select(
        "owner", "n", "bucket"
    )
    entries = materialize(entries)
    bucket_sizes = (
        entries.groupBy("bucket").agg(F.count("*").alias("crowd")).where("crowd > 1")
    )
    entries = materialize(lookup_join(entries, bucket_sizes.hint("merge"), "bucket"))
    is_small = F.col("crowd") <= LARGEST_PAIRED_BUCKET
    candidates = (
        tiled_join(
            *(
                rename_for_side(entries.where(is_small), side, "bucket")
                for side in "ab"
            ),
            "bucket",
        )
        .where("a < b")
        .where(F.least("n_a", "n_b") / F.greatest("n_a", "n_b") >= threshold)
        .select("a", "b", "n_a", "n_b")
    )
    skewed_owners = entries.where(~is_small).select("owner", "n")
    if not skewed_owners.isEmpty():
        candidates = candidates.union(
            canonicalize_pairs(search_by_prefix(skewed_owners.distinct()))
        )
    return candidates.distinct()


def bucket_profile(signatures: DataFrame, banding: Banding) -> DataFrame:
    """Summarize bucket counts, bucket sizes and candidate pair counts per band."""
    bucket_size = F.col("count")
    buckets = band_entries(signatures, banding).groupBy("band", "values").count()
    return (
        pad_group_keys(buckets, "band", range(1, banding.bands + 1))
        .groupBy("band")
        .agg(
            F.count(bucket_size).alias("n_buckets"),
            F.count_if(bucket_size == 1).alias("n_singletons"),
            F.zeroifnull(F.max(bucket_size)).alias("largest_bucket"),
            sum_or_zero(F.shiftright(bucket_size * (bucket_size - 1), 1)).alias(
                "n_pairs"
            ),
        )
    )


def recall_by_bands(exact_graph: SimilarityGraph, banding: Banding) -> DataFrame:
    """Compute LSH recall against the exact graph using the first 1, 2, ... bands."""
    signatures = exact_graph.sets.groupBy("owner").agg(
        minhash(F.col("member"), banding.family).alias("signature")
    )
    band_counts = list(range(1, banding.bands + 1))
    links = join_both_sides(exact_graph.counted_links(), signatures).select(
        "n_pairs",
        first_shared_band(F.col("signature_a"), F.col("signature_b"), banding).alias(
            "band"
        ),
    )
    links_by_band_count = links.withColumn("n_bands", F.explode(F.lit(band_counts)))
    return (
        pad_group_keys(links_by_band_count, "n_bands", band_counts)
        .groupBy("n_bands")
        .agg(
            sum_or_zero(F.col("n_pairs")).alias("n_true"),
            sum_or_zero(
                F.when(F.col("band") <= F.col("n_bands"), F.col("n_pairs"))
            ).alias("n_found"),
        )
        .withColumn("recall", F.try_divide("n_found", "n_true"))
    )
