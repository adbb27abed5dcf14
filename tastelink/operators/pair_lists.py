"""Evaluation of predicted item pairs against a reference list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastelink.operators.jaccard import SimilarityGraph
from tastelink.operators.reports import labelled_union, sum_or_zero

ITEM_PAIR = ["item_a", "item_b"]


def distinct_pairs(listed: DataFrame) -> DataFrame:
    """Drop self-pairs, put the smaller id first and deduplicate."""
    return (
        listed.where(F.col("item_a") != F.col("item_b"))
        .select(
            F.least(*ITEM_PAIR).alias("item_a"), F.greatest(*ITEM_PAIR).alias("item_b")
        )
        .distinct()
    )


def matched_pairs(predicted: DataFrame, listed: DataFrame) -> DataFrame:
    """Return the rows of `predicted` whose pair is also in `listed`."""
    return predicted.join(listed.select(*ITEM_PAIR).distinct(), ITEM_PAIR, "left_semi")


def unmatched_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Anti-join `left` with `right` to get false positives or, when swapped, false negatives."""
    return left.join(right.select(*ITEM_PAIR).distinct(), ITEM_PAIR, "left_anti")


def reconcile_pairs(predicted: DataFrame, listed: DataFrame) -> DataFrame:
    """Full outer join the pairs as given and add a `status`: both, found_only or listed_only."""
    joined = predicted.withColumn("_found", F.lit(True)).join(
        listed.select(*ITEM_PAIR).distinct().withColumn("_listed", F.lit(True)),
        ITEM_PAIR,
        "full",
    )
    status = (
        F.when(F.col("_found") & F.col("_listed"), "both")
        .when(F.col("_found"), "found_only")
        .otherwise("listed_only")
    )
    return joined.withColumn("status", status).drop("_found", "_listed")


def pair_precision_recall(predicted: DataFrame, listed: DataFrame) -> DataFrame:
    """Return one row of `tp`, `fp`, `fn`, `precision` and `recall`; `listed` is ground truth."""
    status = F.col("status")
    counts = reconcile_pairs(predicted, listed).agg(
        F.count_if(status == "both").alias("tp"),
        F.count_if(status == "found_only").alias("fp"),
        F.count_if(status == "listed_only").alias("fn"),
    )
    return _with_precision_recall(counts)


def graph_precision_recall(graph: SimilarityGraph, listed: DataFrame) -> DataFrame:
    """Compute `pair_precision_recall` for a graph, counting its pairs without expanding them."""
    listed = listed.select(*ITEM_PAIR).distinct().withColumn("n_pairs", F.lit(1))
    sides = {
        "found": graph.counted_links(),
        "listed": listed,
        "both": graph.among(listed),
    }
    n_found, n_listed, tp = (
        sum_or_zero(F.when(F.col("side") == side, F.col("n_pairs"))) for side in sides
    )
    pairs = labelled_union(
        "side", {side: df.select("n_pairs") for side, df in sides.items()}
    )
    return _with_precision_recall(
        pairs.agg(tp, n_found - tp, n_listed - tp).toDF("tp", "fp", "fn")
    )


def _with_precision_recall(counts: DataFrame) -> DataFrame:
    tp = F.col("tp")
    return counts.select(
        "*",
        F.try_divide(tp, tp + F.col("fp")).alias("precision"),
        F.try_divide(tp, tp + F.col("fn")).alias("recall"),
    )
