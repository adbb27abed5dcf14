"""Matrix factorisation by alternating least squares.

The objective is the squared error plus a regularisation term weighted by each vector's rating count
(Zhou et al., 2008), or its implicit-feedback variant (Hu, Koren and Volinsky, 2008). A single
trainer supports all dataset sizes, 64-bit ids, and items whose ratings do not fit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastelink.config import AlsSettings
from tastelink.files import read_json, write_json
from tastelink.functions.numbers import clip
from tastelink.functions.vectors import dot
from tastelink.operators.evaluation import rmse
from tastelink.operators.half_step import RatingBlocks
from tastelink.operators.overlap import USERS
from tastelink.operators.ratings import PAIR, Holdout, user_means
from tastelink.operators.reports import labelled_union
from tastelink.operators.skew import lookup_join
from tastelink.parallel import run_concurrently
from tastelink.scratch import drop_materialized, materialize
from tastelink.sources.versioned import AppendTable

FACTOR_SCHEMA = "kind string, id long, n_ratings long, factors array<double>"
DEFAULT_ALS = AlsSettings()


@dataclass(frozen=True)
class FactorModel:
    """An ALS model with `n_ratings` and `factors` keyed by the original `user_id` and `item_id`."""

    users: DataFrame
    items: DataFrame
    settings: AlsSettings

    @classmethod
    def from_table(cls, table: DataFrame, settings: AlsSettings) -> FactorModel:
        """Build a model from the combined factor table returned by `table()`."""

        def select_factors(kind: str) -> DataFrame:
            rows = table.where(F.col("kind") == kind)
            return rows.select(F.col("id").alias(f"{kind}_id"), "n_ratings", "factors")

        return cls(select_factors("user"), select_factors("item"), settings)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> FactorModel:
        """Load the latest saved model, including any users appended to it."""
        factors_table = _factors_table(spark, model_dir)
        version = factors_table.last_batch()
        if version < 0:
            raise FileNotFoundError(f"{model_dir} holds no finished model")
        settings = AlsSettings(
            **read_json(spark, f"{model_dir}/settings/{version}.json")
        )
        df = factors_table.read([version]).union(
            _new_users_table(spark, model_dir, version).read()
        )
        return cls.from_table(df, settings)

    def table(self) -> DataFrame:
        """Union user and item factors into one table of `kind`, `id`, `n_ratings` and `factors`."""
        users = self.users.withColumnRenamed("user_id", "id")
        items = self.items.withColumnRenamed("item_id", "id")
        return labelled_union("kind", {"user": users, "item": items})

    def save(self, model_dir: str) -> FactorModel:
        """Save a new version and return the stored model.

        Readers see the previous version until the write is committed.
        """
        spark = self.users.sparkSession
        factors_table = _factors_table(spark, model_dir)
        version = factors_table.last_batch() + 1
        write_json(spark, f"{model_dir}/settings/{version}.json", asdict(self.settings))
        factors_table.append(version, self.table())
        return FactorModel.from_table(factors_table.read([version]), self.settings)


def _factors_table(spark: SparkSession, model_dir: str) -> AppendTable:
    return AppendTable(spark, f"{model_dir}/factors", FACTOR_SCHEMA)


def _new_users_table(spark: SparkSession, model_dir: str, version: int) -> AppendTable:
    return AppendTable(spark, f"{model_dir}/newcomers/{version}", FACTOR_SCHEMA)


def append_users_to_saved_model(users: DataFrame, model_dir: str) -> None:
    """Atomically append `fold_in_users` output to the saved model, without rewriting factors."""
    spark = users.sparkSession
    new_users = _new_users_table(
        spark, model_dir, _factors_table(spark, model_dir).last_batch()
    )
    rows = users.withColumns({"kind": F.lit("user"), "id": F.col("user_id")})
    new_users.append(new_users.last_batch() + 1, rows)


def fit_als(ratings: DataFrame, settings: AlsSettings = DEFAULT_ALS) -> FactorModel:
    """Fit user and item factors. The result is deterministic for the same ratings and settings."""
    return fit_als_models(ratings, [settings])[0]


def fit_als_models(ratings: DataFrame, trials: list[AlsSettings]) -> list[FactorModel]:
    """Fit one ALS model per entry in `trials`, preparing the rating matrix only once."""
    blocks = RatingBlocks(ratings)

    def fit(settings: AlsSettings) -> FactorModel:
        return FactorModel(*blocks.train(settings), settings)

    jobs = [partial(fit, settings) for settings in trials]
    models = run_concurrently(ratings.sparkSession, *jobs, rows_each=blocks.n_ratings)
    drop_materialized(blocks.placed, *blocks.pages.values())
    return models


def score_als(model: FactorModel, requests: DataFrame, how: str = "inner") -> DataFrame:
    """Add the dot product of the user and item factors as `prediction`.

    Requests with an unknown user or item are dropped, or get a null prediction if `how` is "left".
    """
    users = model.users.select("user_id", F.col("factors").alias("user_factors"))
    items = model.items.select("item_id", F.col("factors").alias("item_factors"))
    joined = lookup_join(
        lookup_join(requests, users, "user_id", how), items, "item_id", how
    )
    prediction = dot("user_factors", "item_factors", model.settings.rank)
    return joined.select(*requests.columns, prediction.alias("prediction"))


def predict_als(
    train: DataFrame,
    requests: DataFrame,
    settings: AlsSettings = DEFAULT_ALS,
    scale: tuple[float, float] | None = None,
) -> DataFrame:
    """Train a model and score requests with a known user and item, clipping to `scale` if given."""
    scored = score_als(fit_als(train, settings), requests)
    return (
        scored.withColumn("prediction", clip(F.col("prediction"), *scale))
        if scale
        else scored
    )


def predict_als_with_fallback(
    train: DataFrame, requests: DataFrame, settings: AlsSettings = DEFAULT_ALS
) -> DataFrame:
    """Return every request with its `prediction` and `source`: model, user_mean or none.

    Model scores are clipped to the range of the training ratings.
    """
    min_rating, max_rating = train.agg(F.min("rating"), F.max("rating")).first()
    scored = score_als(fit_als(train, settings), requests, "left")
    score = F.col("prediction")
    mean = F.col("mean_rating")
    source = F.when(score.isNotNull(), "model").when(mean.isNotNull(), "user_mean")
    return lookup_join(scored, user_means(train), "user_id", "left").select(
        *PAIR,
        F.coalesce(clip(score, min_rating, max_rating), mean).alias("prediction"),
        source.otherwise("none").alias("source"),
    )


def fold_in_users(model: FactorModel, ratings: DataFrame) -> DataFrame:
    """Compute `n_ratings`, `factors` and `fit_rmse` for users in `ratings` but not in the model.

    Ratings of items missing from the model are ignored, and item factors are held fixed.
    """
    ratings = lookup_join(
        ratings.select(*PAIR, "rating"), model.users, "user_id", "left_anti"
    )
    ratings = materialize(ratings)
    users = RatingBlocks(ratings, (USERS,)).refit(USERS, model.items, model.settings)
    user_rmse = (
        score_als(replace(model, users=users), ratings)
        .groupBy("user_id")
        .agg(rmse(F.col("prediction") - F.col("rating")).alias("fit_rmse"))
    )
    return materialize(users.join(user_rmse, "user_id"))


def tune_regularization(
    split: Holdout, reg_params: Sequence[float], settings: AlsSettings = DEFAULT_ALS
) -> tuple[DataFrame, FactorModel]:
    """Train one model per regularisation value and return the trial metrics and the best model.

    All trials use the same initialisation. The best model has the lowest holdout RMSE, with ties
    going to the earlier trial.
    """
    models = fit_als_models(
        split.train, [replace(settings, reg=reg) for reg in reg_params]
    )
    error = F.col("prediction") - F.col("rating")
    is_test = F.col("requested")
    metrics = {
        trial: score_als(model, split.pairs).agg(
            F.lit(float(model.settings.reg)).alias("reg"),
            F.count(F.when(is_test, error)).alias("n_scored"),
            rmse(F.when(~is_test, error)).alias("train_rmse"),
            rmse(F.when(is_test, error)).alias("test_rmse"),
        )
        for trial, model in enumerate(models, start=1)
    }
    # Each evaluation joins factors to every rating, so materialize them one at a time.
    trials = labelled_union(
        "trial", {trial: materialize(df) for trial, df in metrics.items()}
    )
    best_trial = trials.orderBy(F.asc_nulls_last("test_rmse"), "trial").first().trial
    return (
        trials.withColumn("is_best", F.col("trial") == best_trial),
        models[best_trial - 1],
    )
