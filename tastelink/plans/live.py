"""Incremental and streaming queries that update stored tables as ratings and requests arrive.

Each query processes the available data and returns its table. Rerunning it with the same output
directory resumes from where the previous run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastelink.jobs import refresh
from tastelink.plans import inputs
from tastelink.sources.tables import read_table, stream_table
from tastelink.streaming.ratings import CurrentRatings, RatingFileLoader, SignatureIndex
from tastelink.streaming.serving import (
    ErrorMonitor,
    ItemModel,
    PredictionJob,
    StoredMatrix,
)
from tastelink.streaming.views import (
    Factors,
    ItemWeights,
    LedgerView,
    SimilarPairs,
    UserMeans,
)


def merge_rating_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge rating inserts, updates and deletes from the change feed into the stored matrix."""
    events = read_table(spark, data_dir, "rating_events")
    resolved_dir = inputs.resolve_output_dir(spark, output_dir)
    ledger = refresh.merge_events(
        inputs.read_matrix(spark, data_dir), events, resolved_dir
    )
    return ledger.current().drop("rated_at")


def similar_pairs_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored similar pairs from the change feed and return the changed pairs."""
    events = read_table(spark, data_dir, "rating_events")
    resolved_dir = inputs.resolve_output_dir(spark, output_dir)
    return refresh.refresh_similar_pairs(
        inputs.read_matrix(spark, data_dir), events, resolved_dir
    )


def stream_load_rating_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest incoming export lines into a typed log with exactly-once semantics."""
    job = RatingFileLoader(spark, inputs.resolve_output_dir(spark, output_dir))
    return job.catch_up(stream_table(spark, data_dir, "rating_lines"))


def stream_current_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the current ratings table, handling late and duplicate events."""
    job = CurrentRatings(spark, inputs.resolve_output_dir(spark, output_dir))
    return job.catch_up(stream_table(spark, data_dir, "rating_events"))


def stream_minhash_signatures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each item's MinHash signature as new users rate it."""
    job = SignatureIndex(spark, inputs.resolve_output_dir(spark, output_dir))
    return job.catch_up(stream_table(spark, data_dir, "rating_events"))


def stream_user_means(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each user's mean rating, which serves as the cold-start prediction."""
    return _run_view_stream(spark, data_dir, output_dir, UserMeans)


def stream_similar_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the similar item pairs as ratings are added and deleted."""
    return _run_view_stream(spark, data_dir, output_dir, SimilarPairs)


def stream_item_weights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update item-item correlations as rating events arrive."""
    return _run_view_stream(spark, data_dir, output_dir, ItemWeights)


def stream_als_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a refreshed ALS model for each micro-batch of events."""
    return _run_view_stream(spark, data_dir, output_dir, Factors)


def stream_predict_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict ratings for incoming requests from each item's precomputed top 10 neighbors."""
    resolved_dir = inputs.resolve_output_dir(spark, output_dir)
    model = ItemModel(
        inputs.read_matrix(spark, data_dir), f"{resolved_dir}/serving_model"
    )
    job = PredictionJob(spark, resolved_dir, model)
    return job.catch_up(stream_table(spark, data_dir, "rating_requests"))


def stream_error_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the daily error of item-based predictions against incoming ratings."""
    resolved_dir = inputs.resolve_output_dir(spark, output_dir)
    model = StoredMatrix(
        inputs.read_matrix(spark, data_dir), f"{resolved_dir}/monitored_model"
    )
    job = ErrorMonitor(spark, resolved_dir, model)
    return job.catch_up(stream_table(spark, data_dir, "rating_events"))


def _run_view_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None, kind: type[LedgerView]
) -> DataFrame:
    resolved_dir = inputs.resolve_output_dir(spark, output_dir)
    view = kind(spark, resolved_dir)
    CurrentRatings(spark, resolved_dir, [view]).catch_up(
        stream_table(spark, data_dir, "rating_events")
    )
    return view.table.read()
