"""Shared input readers and output directory resolution for the named queries."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tastelink.operators.jaccard import SimilarityGraph, similarity_graph
from tastelink.operators.pair_lists import distinct_pairs
from tastelink.operators.ratings import (
    PAIR,
    Holdout,
    holdout,
    to_cells,
    to_interactions,
)
from tastelink.scratch import materialize, new_scratch_path
from tastelink.sources.tables import read_table

logger = logging.getLogger(__name__)


def read_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deduplicated rating matrix with timestamps, for queries that scan it once."""
    return to_cells(read_table(spark, data_dir, "ratings"))


def materialize_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the rating matrix for queries that scan it repeatedly."""
    return materialize(read_matrix(spark, data_dir).select(*PAIR, "rating"))


def read_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read user-item interactions from `ratings`, ignoring the rating values."""
    return to_interactions(read_table(spark, data_dir, "ratings"))


def build_item_similarity_graph(spark: SparkSession, data_dir: str) -> SimilarityGraph:
    """Build the graph of item pairs whose user sets meet the default Jaccard threshold."""
    return similarity_graph(read_interactions(spark, data_dir))


def split(spark: SparkSession, data_dir: str) -> Holdout:
    """Split the rating matrix into train and test sets, holding out the `rating_requests` pairs."""
    return holdout(
        read_matrix(spark, data_dir), read_table(spark, data_dir, "rating_requests")
    )


def listed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct pairs in `listed_pairs`, with the smaller id first."""
    return distinct_pairs(read_table(spark, data_dir, "listed_pairs"))


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir`, defaulting to a new path under the shared scratch directory."""
    resolved_dir = output_dir or new_scratch_path(spark, "output")
    logger.info("writing to %s", resolved_dir)
    return resolved_dir
