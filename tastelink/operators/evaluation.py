"""Evaluation metrics for rating predictions and recommendation lists."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastelink.config import DEFAULT_TOP_N
from tastelink.functions.errors import BUCKET_LABELS, abs_error, error_bucket
from tastelink.operators.ratings import PAIR, Holdout
from tastelink.operators.reports import labelled_union, sum_or_zero, pad_group_keys
from tastelink.operators.skew import lookup_join

BUCKET_COLUMNS = [f"err_{bucket}" for bucket in range(len(BUCKET_LABELS))]
QUANTILE_ACCURACY = 10_000


def attach_actuals(predictions: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add the `actual` rating and absolute `error`. A row is *scored* if `error` is not null."""
    actuals = ratings.select(*PAIR, F.col("rating").alias("actual"))
    error = abs_error(F.col("prediction"), F.col("actual"))
    return predictions.join(actuals, PAIR, "left").withColumn("error", error)


def rmse(error: Column) -> Column:
    """Return the root mean squared error aggregate, which is null if no rows are scored."""
    return F.sqrt(F.avg(error * error))


def _metric_columns(errors: DataFrame) -> list[Column]:
    error = F.col("error")
    bucket = error_bucket(error)
    metrics = [
        F.count("user_id").alias("n_requests"),
        F.count("prediction").alias("n_predicted"),
        F.count(error).alias("n_scored"),
        *[
            F.count_if(bucket == index).alias(name)
            for index, name in enumerate(BUCKET_COLUMNS)
        ],
        rmse(error).alias("rmse"),
        F.avg(error).alias("mae"),
    ]
    if "is_fallback" in errors.columns:
        metrics += [
            F.count_if(error.isNotNull() & F.col("is_fallback")).alias("n_fallback"),
            F.avg(F.when(error.isNotNull(), F.col("n_neighbors"))).alias(
                "mean_neighbors"
            ),
        ]
    return metrics


def accuracy_metrics(errors: DataFrame, *keys: str) -> DataFrame:
    """Compute coverage, error buckets, `rmse` and `mae` by `keys`, or overall if none are given.

    Neighborhood predictors also get `n_fallback` and `mean_neighbors` over the scored rows.
    """
    return errors.groupBy(*keys).agg(*_metric_columns(errors))


def accuracy_by_key(
    errors: DataFrame, key: str, values: Iterable[int | str]
) -> DataFrame:
    """Compute `accuracy_metrics` with a row for each of `values`, including empty groups."""
    return accuracy_metrics(pad_group_keys(errors, key, values), key)


def compare_methods(
    predictions: Mapping[str, DataFrame], ratings: DataFrame
) -> DataFrame:
    """Compute `accuracy_metrics` for each prediction `method`."""
    errors = attach_actuals(labelled_union("method", predictions), ratings)
    return accuracy_by_key(errors, "method", predictions)


def error_histogram(errors: DataFrame) -> DataFrame:
    """Return the `label` and count `n` of each error `bucket`, including empty buckets."""
    bucketed = errors.where(F.col("error").isNotNull()).withColumn(
        "bucket", error_bucket(F.col("error"))
    )
    label = F.get(F.lit(list(BUCKET_LABELS)), "bucket").alias("label")
    return (
        pad_group_keys(bucketed, "bucket", range(len(BUCKET_LABELS)))
        .groupBy("bucket")
        .agg(F.count("error").alias("n"))
        .select("bucket", label, "n")
    )


def error_quantiles(errors: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Estimate `abs_error` at each percentile `pct` using a sketch with up to 0.01% rank error."""
    fractions = [percentile / 100 for percentile in percentiles]
    summary = errors.agg(
        F.count("error").alias("n_scored"),
        F.percentile_approx("error", fractions, QUANTILE_ACCURACY).alias("quantiles"),
    )
    return summary.select(
        "*", F.posexplode(F.lit(list(percentiles))).alias("index", "pct")
    ).select("pct", "n_scored", F.get("quantiles", "index").alias("abs_error"))


def request_coverage(split: Holdout) -> DataFrame:
    """Count warm requests and cold-start requests (item, user or both unseen in training)."""
    requests = split.test
    for key in PAIR:
        train_keys = split.train.select(
            key, F.lit(True).alias(f"knows_{key}")
        ).distinct()
        requests = lookup_join(requests, train_keys, key, "left")
    is_known_user = F.col("knows_user_id")
    is_known_item = F.col("knows_item_id")
    status = (
        F.when(is_known_user & is_known_item, "warm")
        .when(is_known_user, "new_item")
        .when(is_known_item, "new_user")
        .otherwise("new_both")
    )
    statuses = ["warm", "new_item", "new_user", "new_both"]
    total_requests = F.sum("n_requests").over(Window.partitionBy())
    return (
        pad_group_keys(requests.withColumn("status", status), "status", statuses)
        .groupBy("status")
        .agg(
            F.count("user_id").alias("n_requests"),
            F.count("rating").alias("n_with_actual"),
        )
        .withColumn("share", F.try_divide("n_requests", total_requests))
    )


def _ranking_hits(
    recommendations: Mapping[str, DataFrame], relevant: DataFrame
) -> DataFrame:
    """Return each hit's `method`, `user_id` and `rank`, joining against one row per list."""
    entries = F.collect_list(F.struct("item_id", "rank")).alias("entries")
    grouped = {
        method: df.groupBy("user_id").agg(entries)
        for method, df in recommendations.items()
    }
    user_lists = labelled_union("method", grouped).selectExpr(
        "method", "user_id", "entries.item_id AS items", "entries.rank AS ranks"
    )
    return (
        lookup_join(relevant, user_lists.hint("merge"), "user_id")
        .selectExpr("*", "posexplode(items) AS (place, listed_id)")
        .where("listed_id = item_id")
        .selectExpr("method", "user_id", "place", "ranks[place] AS rank")
        .distinct()
    )


def ranking_quality(
    recommendations: Mapping[str, DataFrame], split: Holdout, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Compute mean `precision`, `recall` and `ndcg` of top-`n` lists against held-out items.

    Includes every user with both training and held-out ratings, even without recommendations.
    """
    relevant = split.test.where(F.col("rating").isNotNull())
    users = (
        relevant.groupBy("user_id")
        .agg(F.count("*").alias("n_relevant"))
        .join(split.train.select("user_id").distinct(), "user_id")
        .withColumn("method", F.explode(F.lit(list(recommendations))))
    )

    def discounted_gain(rank: Column) -> Column:
        return 1 / F.log2(rank + 1)

    hits = (
        _ranking_hits(recommendations, relevant)
        .groupBy("method", "user_id")
        .agg(
            F.count("*").alias("hits"),
            F.sum(discounted_gain(F.col("rank"))).alias("gain"),
        )
    )
    ideal_ranks = F.sequence(F.lit(1), F.least("n_relevant", F.lit(n)))
    ideal_dcg = F.aggregate(
        ideal_ranks, F.lit(0.0), lambda acc, rank: acc + discounted_gain(rank)
    )
    n_users = F.count("user_id")
    per_user = users.join(hits, ["method", "user_id"], "left")
    return (
        pad_group_keys(per_user, "method", recommendations)
        .groupBy("method")
        .agg(
            n_users.alias("n_users"),
            F.try_divide(sum_or_zero(F.col("hits") / n), n_users).alias("precision"),
            F.try_divide(
                sum_or_zero(F.col("hits") / F.col("n_relevant")), n_users
            ).alias("recall"),
            F.try_divide(sum_or_zero(F.col("gain") / ideal_dcg), n_users).alias("ndcg"),
        )
    )
