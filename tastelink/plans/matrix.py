"""Queries that validate, write and split the rating matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastelink.config import DEFAULT_SEED
from tastelink.operators import profiles
from tastelink.operators.overlap import USERS
from tastelink.operators.ratings import (
    PAIR,
    audit,
    sample_cells,
    to_cells,
    unusable_rows,
)
from tastelink.plans import inputs
from tastelink.scratch import materialize
from tastelink.sources.tables import read_table, write_table
from tastelink.sources.text_export import write_requests


def rating_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest valid rating per user-item pair and quarantine invalid rows."""
    resolved_dir = inputs.resolve_output_dir(spark, output_dir)
    ratings = read_table(spark, data_dir, "ratings")
    write_table(unusable_rows(ratings), resolved_dir, "quarantine/ratings")
    return write_table(to_cells(ratings), resolved_dir, "matrix")


def ratings_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality metrics before a run: invalid rows, duplicate pairs, shape and skew."""
    return audit(read_table(spark, data_dir, "ratings"))


def holdout_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write separate train and test tables and return each pair's split assignment."""
    resolved_dir = inputs.resolve_output_dir(spark, output_dir)
    split = inputs.split(spark, data_dir)
    write_table(split.train, resolved_dir, "train")
    write_table(split.test, resolved_dir, "test")
    return split.roles()


def sample_test_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    fraction: float = 0.2,
) -> DataFrame:
    """Sample a reproducible test set of rated pairs and write it as a requests CSV."""
    sampled_df = sample_cells(inputs.read_matrix(spark, data_dir), fraction, seed)
    sampled_df = materialize(sampled_df.select(*PAIR, "rating"))
    write_requests(sampled_df, inputs.resolve_output_dir(spark, output_dir))
    return sampled_df


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user with their full rating history, rating count and mean."""
    return profiles.user_profiles(inputs.read_matrix(spark, data_dir))


def user_profile_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rating history, paginated to bound the row size."""
    return profiles.paged_profiles(inputs.read_matrix(spark, data_dir), USERS)


def item_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's paginated users and ratings, with its rating count and mean."""
    return profiles.item_profiles(inputs.read_matrix(spark, data_dir))


def item_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a paginated list of distinct users per item, ignoring the rating values."""
    return profiles.item_audiences(inputs.read_interactions(spark, data_dir))
