"""Queries over the raw CSV exports stored in `rating_lines`, `request_lines` and `pair_lines`.

The jobs here use the classic preset. `tastelink.jobs.csv_jobs` runs the same jobs on CSV files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tastelink.jobs import csv_jobs
from tastelink.operators.evaluation import BUCKET_COLUMNS
from tastelink.operators.reports import labelled_union
from tastelink.plans.inputs import resolve_output_dir
from tastelink.sources import csv_files
from tastelink.sources.tables import table_path, write_table


def load_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the ratings export into a typed table, keeping the last valid line for each pair."""
    path = table_path(data_dir, "rating_lines")
    return csv_jobs.load_ratings(
        spark, path, resolve_output_dir(spark, output_dir)
    ).rows


def load_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the requests export into a typed table of distinct pairs."""
    path = table_path(data_dir, "request_lines")
    return csv_jobs.load_requests(
        spark, path, resolve_output_dir(spark, output_dir)
    ).rows


def rejected_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the malformed lines of both exports and report why each was rejected."""
    rejected = {}
    for layout in (csv_files.RATING_LAYOUT, csv_files.REQUEST_LAYOUT):
        lines = csv_files.read_lines(spark, table_path(data_dir, layout.name))
        parsed = csv_files.parse_lines(lines, layout, header=True)
        rejected[layout.name] = csv_files.rejected_lines(parsed)
    resolved_dir = resolve_output_dir(spark, output_dir)
    quarantined = write_table(
        labelled_union("source", rejected), resolved_dir, "quarantine/rejected_lines"
    )
    return quarantined.drop("line")


def similar_items_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the item pairs that share an LSH bucket and have a Jaccard similarity of 0.5 or more."""
    path = table_path(data_dir, "rating_lines")
    return csv_jobs.find_similar_items(
        spark, path, resolve_output_dir(spark, output_dir)
    ).rows


def pair_precision_recall_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the precision and recall of `similar_items_job` against the supplied pair list."""
    paths = table_path(data_dir, "rating_lines"), table_path(data_dir, "pair_lines")
    return csv_jobs.check_similar_items(
        spark, *paths, resolve_output_dir(spark, output_dir)
    ).rows


def user_cf_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict held-out ratings with user-based CF, write them and report their error."""
    return _predict(spark, "user_cf", data_dir, output_dir)


def item_cf_lsh_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict held-out ratings with item-based CF over LSH neighbours, and report their error."""
    return _predict(spark, "item_cf_lsh", data_dir, output_dir)


def item_cf_top_k_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict held-out ratings with top-k item-based CF (k = 10), and report their error."""
    return _predict(spark, "item_cf_top_k", data_dir, output_dir)


def als_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict held-out ratings with an ALS model, and report their error and coverage."""
    return _predict(spark, "als", data_dir, output_dir)


def cf_accuracy_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the error histogram and RMSE of the three neighbourhood jobs."""
    report = _compare(spark, list(csv_jobs.NEIGHBOR_METHODS), data_dir, output_dir)
    return report.select(
        "method", "n_requests", "n_scored", "n_fallback", *BUCKET_COLUMNS, "rmse"
    )


def compare_methods_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare all four prediction jobs on the held-out ratings that every one of them predicts."""
    report = _compare(spark, csv_jobs.METHODS, data_dir, output_dir)
    return report.select("method", "n_scored", *BUCKET_COLUMNS, "rmse", "mae")


def cf_workload_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the comparisons made by each neighbourhood job, to show how much work LSH saves."""
    resolved_dir = resolve_output_dir(spark, output_dir)
    return csv_jobs.estimate_workload(
        spark, *_export_paths(data_dir), resolved_dir
    ).rows


def _export_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "rating_lines"), table_path(data_dir, "request_lines")


def _predict(
    spark: SparkSession, method: str, data_dir: str, output_dir: str | None
) -> DataFrame:
    resolved_dir = resolve_output_dir(spark, output_dir)
    result = csv_jobs.predict_ratings(
        spark, method, *_export_paths(data_dir), resolved_dir
    )
    return result.rows.drop("n_neighbors")


def _compare(
    spark: SparkSession, methods: Sequence[str], data_dir: str, output_dir: str | None
) -> DataFrame:
    resolved_dir = resolve_output_dir(spark, output_dir)
    return csv_jobs.compare_predictors(
        spark, methods, *_export_paths(data_dir), resolved_dir
    ).rows
