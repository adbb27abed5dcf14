"""User and item profiles as sorted arrays, for storage and serving."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastelink.operators.overlap import ITEMS, Axis
from tastelink.operators.ratings import mean_ratings
from tastelink.operators.skew import lookup_join, with_row_number
from tastelink.scratch import materialize

PAGE_SIZE = 1000


def user_profiles(ratings: DataFrame) -> DataFrame:
    """Return one row per user with all their (item, rating) entries, sorted by item.

    A user's full history must fit in one row. Use `paged_profiles` if it might not.
    """
    return ratings.groupBy("user_id").agg(
        F.count("*").alias("n_ratings"),
        F.avg("rating").alias("mean_rating"),
        F.sort_array(F.collect_list(F.struct("item_id", "rating"))).alias("profile"),
    )


def item_profiles(ratings: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return each item's (user, rating) entries, sorted by user and paginated."""
    return paged_profiles(ratings, ITEMS, page_size)


def paged_profiles(
    ratings: DataFrame, axis: Axis, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return profiles in pages numbered from 1, each with its owner's overall count and mean."""
    ratings = materialize(ratings.select("user_id", "item_id", "rating"))
    pages = _pages(ratings, axis, F.struct(axis.member, "rating"), "profile", page_size)
    return lookup_join(pages, mean_ratings(ratings, axis.owner), axis.owner).select(
        axis.owner, "page", "n_ratings", "mean_rating", "profile"
    )


def item_audiences(interactions: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return each item's `users`, sorted in ascending order and paginated."""
    return _pages(
        materialize(interactions), ITEMS, F.col("user_id"), "users", page_size
    )


def _pages(
    df: DataFrame, axis: Axis, entry: Column, output_col: str, page_size: int
) -> DataFrame:
    page = F.ceil(F.col("position") / page_size).cast("int").alias("page")
    return (
        with_row_number(df, [axis.owner], [axis.member])
        .groupBy(axis.owner, page)
        .agg(F.sort_array(F.collect_list(entry)).alias(output_col))
    )
