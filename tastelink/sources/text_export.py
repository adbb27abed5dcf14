"""Export results as headerless `id, id, score` text, globally sorted across part files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastelink.functions.text import format_score
from tastelink.operators.pair_lists import ITEM_PAIR
from tastelink.operators.ratings import PAIR

SEPARATOR = ", "


def order_results(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition and sort by numeric keys so that part file name order matches key order."""
    return df.orderBy(*keys)


def _write_scored(df: DataFrame, keys: Sequence[str], score_col: str, path: str) -> str:
    line = F.concat_ws(SEPARATOR, *keys, format_score(F.col(score_col)))
    scored = df.where(F.col(score_col).isNotNull())
    order_results(scored, keys).select(line).write.mode("overwrite").text(path)
    return path


def write_similar_pairs(pairs: DataFrame, folder: str) -> str:
    """Write `item_a, item_b, jaccard` lines to `similar_pairs` in `folder` and return the path."""
    return _write_scored(pairs, ITEM_PAIR, "jaccard", f"{folder}/similar_pairs")


def write_predictions(predictions: DataFrame, folder: str) -> str:
    """Write the non-null predictions to `predictions` in `folder` and return the path."""
    return _write_scored(predictions, PAIR, "prediction", f"{folder}/predictions")


def write_requests(requests: DataFrame, folder: str) -> str:
    """Write pairs as CSV with a header to `test_requests` in `folder` and return the path."""
    path = f"{folder}/test_requests"
    requests.select(*PAIR).write.mode("overwrite").csv(path, header=True)
    return path
