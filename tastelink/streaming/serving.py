"""Streaming jobs that serve predictions from a stored item model and monitor its accuracy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastelink.functions.errors import abs_error
from tastelink.operators.evaluation import BUCKET_COLUMNS, accuracy_metrics
from tastelink.operators.neighbor_lists import best_neighbors
from tastelink.operators.neighborhood import predict_from_weights, predict_item_cf
from tastelink.operators.overlap import ITEMS
from tastelink.operators.ratings import PAIR, has_ids, is_usable
from tastelink.scratch import materialize
from tastelink.sources.tables import repartition_small_scan
from tastelink.sources.versioned import AppendTable, UpsertTable
from tastelink.streaming.base import StreamJob
from tastelink.streaming.ledger import CELL_SCHEMA

MICROSECONDS_PER_DAY = 86_400_000_000
DAILY_COUNTS = ("n_events", "n_scored", *BUCKET_COLUMNS)


class ItemModel:
    """Serves predictions from stored ratings and each item's precomputed top neighbors.

    The model is built from `ratings` unless it already exists in `folder`, e.g. after a restart.
    """

    def __init__(self, ratings: DataFrame, folder: str) -> None:
        self.by_user = _get_or_create_table(ratings, f"{folder}/by_user", "user_id")
        schema = "item_id long, neighbor_id long, weight double"
        self.weights = AppendTable(
            ratings.sparkSession, f"{folder}/weights", schema, "item_id"
        )
        if not self.weights.batches():
            self.weights.append(
                0, best_neighbors(repartition_small_scan(self.by_user.read()), ITEMS)
            )

    def predict(self, requests: DataFrame) -> DataFrame:
        """Predict ratings for distinct requests, reading only the relevant ratings and weights."""
        histories = materialize(self.by_user.lookup(requests))
        return predict_from_weights(histories, requests, self.weights.lookup(requests))


class StoredMatrix:
    """A stored rating matrix from which `predict_item_cf` computes weights on demand."""

    def __init__(self, ratings: DataFrame, folder: str) -> None:
        self.by_user = _get_or_create_table(ratings, f"{folder}/by_user", "user_id")
        self.by_item = _get_or_create_table(
            self.by_user.read(), f"{folder}/by_item", "item_id"
        )

    def predict(self, requests: DataFrame) -> DataFrame:
        """Score distinct requests using ratings of their items and of items their users rated."""
        items = (
            self.by_user.lookup(requests)
            .select("item_id")
            .union(requests.select("item_id"))
        )
        return predict_item_cf(
            repartition_small_scan(materialize(self.by_item.lookup(items))), requests
        )


def _get_or_create_table(ratings: DataFrame, folder: str, key: str) -> AppendTable:
    table = AppendTable(ratings.sparkSession, folder, CELL_SCHEMA, key)
    table.append(0, ratings)
    return table


class PredictionJob(StreamJob):
    """Appends one prediction per distinct request."""

    name = "answers"

    def __init__(self, spark: SparkSession, folder: str, model: ItemModel) -> None:
        super().__init__(spark, folder)
        self.model = model
        schema = "user_id long, item_id long, prediction double, n_neighbors long"
        self.answers = AppendTable(spark, f"{folder}/answers", schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.where(has_ids()).select(*PAIR).dropDuplicates()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.answers.append(batch_id, self.model.predict(batch_df))

    def result(self) -> DataFrame:
        return self.answers.read()


def utc_day(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column, regardless of the session time zone."""
    epoch_days = F.floor(
        F.unix_micros(timestamp_col).cast("decimal(19, 0)") / MICROSECONDS_PER_DAY
    )
    return F.date_from_unix_date(epoch_days.cast("int"))


class ErrorMonitor(StreamJob):
    """Tracks prediction error against incoming ratings, aggregated by rating date.

    There is no watermark: late events always count toward their event date, and duplicates are
    dropped no matter how late they arrive.
    """

    name = "daily_errors"

    def __init__(self, spark: SparkSession, folder: str, model: StoredMatrix) -> None:
        super().__init__(spark, folder)
        self.model = model
        count_fields = ", ".join(f"{name} long" for name in DAILY_COUNTS)
        schema = f"day date, {count_fields}, rmse double"
        self.report = UpsertTable(spark, f"{folder}/daily_errors", schema, ["day"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        ratings = stream.where(
            is_usable() & ~F.col("withdrawn") & F.col("rated_at").isNotNull()
        )
        with_day = ratings.select(
            "event_id", *PAIR, "rating", utc_day("rated_at").alias("day")
        )
        return with_day.dropDuplicates(["event_id"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        predictions = self.model.predict(materialize(batch_df.select(*PAIR).distinct()))
        error = abs_error(F.col("prediction"), F.col("rating"))
        delta = accuracy_metrics(
            batch_df.join(predictions, PAIR).withColumn("error", error), "day"
        )
        delta = delta.withColumnRenamed("n_requests", "n_events")
        previous = self.report.read(batch_id - 1).join(
            batch_df.select("day").distinct(), "day"
        )
        squared_error = F.sum(F.col("rmse") * F.col("rmse") * F.col("n_scored"))
        daily_metrics = (
            previous.union(delta.select(*previous.columns))
            .groupBy("day")
            .agg(
                *[F.sum(name).alias(name) for name in DAILY_COUNTS],
                F.sqrt(F.try_divide(squared_error, F.sum("n_scored"))).alias("rmse"),
            )
        )
        self.report.upsert(batch_id, daily_metrics)

    def result(self) -> DataFrame:
        return self.report.read()
