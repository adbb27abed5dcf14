"""Helpers for reports that return a fixed set of rows regardless of the input data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sum_or_zero(column: Column) -> Column:
    """Sum `column`, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(column), F.lit(0))


def pad_group_keys(df: DataFrame, key: str, values: Iterable[int | str]) -> DataFrame:
    """Add an otherwise null row per value, so that grouping by `key` yields each of them."""
    padding = df.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(values))).alias(key)
    )
    return df.unionByName(padding, allowMissingColumns=True)


def labelled_union(label_col: str, dfs: Mapping[int | str, DataFrame]) -> DataFrame:
    """Union the DataFrames by name, tagging each row with its source's label in `label_col`."""
    labelled = (
        df.select(F.lit(label).alias(label_col), "*") for label, df in dfs.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )
