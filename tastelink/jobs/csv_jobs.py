"""Batch jobs that compute similar pairs, predictions and accuracy reports from CSV exports.

Every job writes its results, the rejected input lines (`quarantine`) and `report.json` to its
output directory. A rerun overwrites them.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tastelink.config import CLASSIC, AlsSettings, Settings
from tastelink.files import write_json
from tastelink.operators.als import DEFAULT_ALS, predict_als
from tastelink.operators.evaluation import (
    accuracy_metrics,
    attach_actuals,
    compare_methods,
)
from tastelink.operators.experiments import comparison_workload
from tastelink.operators.minhash import lsh_graph, similar_items
from tastelink.operators.neighborhood import (
    predict_item_cf,
    predict_item_cf_lsh,
    predict_user_cf,
)
from tastelink.operators.pair_lists import graph_precision_recall
from tastelink.operators.ratings import PAIR, Holdout, holdout
from tastelink.parallel import run_concurrently
from tastelink.scratch import materialize
from tastelink.sources.csv_files import (
    DEFAULT_CSV,
    CsvOptions,
    read_ratings,
    read_requests,
    read_truth_pairs,
)
from tastelink.sources.tables import write_table
from tastelink.sources.text_export import write_predictions, write_similar_pairs

logger = logging.getLogger(__name__)

NEIGHBOR_METHODS = {
    "user_cf": predict_user_cf,
    "item_cf_lsh": predict_item_cf_lsh,
    "item_cf_top_k": predict_item_cf,
}
METHODS = (*NEIGHBOR_METHODS, "als")


@dataclass(frozen=True)
class JobOptions:
    """Job configuration, excluding input and output paths."""

    settings: Settings = CLASSIC
    als: AlsSettings = DEFAULT_ALS
    csv: CsvOptions = DEFAULT_CSV


@dataclass(frozen=True)
class JobResult:
    """A job's main output table and its metrics, which are also logged and saved to `report.json`."""

    rows: DataFrame
    report: dict[str, Any]


DEFAULT_OPTIONS = JobOptions()


def load_ratings(
    spark: SparkSession,
    ratings_path: str,
    output_dir: str,
    options: JobOptions = DEFAULT_OPTIONS,
) -> JobResult:
    """Load a ratings export into the `loaded_ratings` table, deduplicated by user-item pair."""
    start_time = time.monotonic()
    ratings = read_ratings(
        spark, ratings_path, _with_quarantine_dir(options.csv, output_dir)
    )
    table = write_table(ratings, output_dir, "loaded_ratings")
    return _finalize_job(table, {"n_ratings": table.count()}, start_time, output_dir)


def load_requests(
    spark: SparkSession,
    requests_path: str,
    output_dir: str,
    options: JobOptions = DEFAULT_OPTIONS,
) -> JobResult:
    """Load a requests export into the `loaded_requests` table, deduplicated by user-item pair."""
    start_time = time.monotonic()
    requests = read_requests(
        spark, requests_path, _with_quarantine_dir(options.csv, output_dir)
    )
    table = write_table(requests, output_dir, "loaded_requests")
    return _finalize_job(table, {"n_requests": table.count()}, start_time, output_dir)


def find_similar_items(
    spark: SparkSession,
    ratings_path: str,
    output_dir: str,
    options: JobOptions = DEFAULT_OPTIONS,
) -> JobResult:
    """Find item pairs rated by nearly the same users and write them as sorted text."""
    start_time = time.monotonic()
    ratings = read_ratings(
        spark, ratings_path, _with_quarantine_dir(options.csv, output_dir)
    )
    pairs = materialize(similar_items(ratings, options.settings))
    write_similar_pairs(pairs, output_dir)
    return _finalize_job(pairs, {"n_pairs": pairs.count()}, start_time, output_dir)


def check_similar_items(
    spark: SparkSession,
    ratings_path: str,
    pairs_path: str,
    output_dir: str,
    options: JobOptions = DEFAULT_OPTIONS,
) -> JobResult:
    """Report the precision and recall of the detected pairs against ground-truth pairs."""
    start_time = time.monotonic()
    csv_options = _with_quarantine_dir(options.csv, output_dir)
    truth_pairs = read_truth_pairs(spark, pairs_path, csv_options)
    graph = lsh_graph(read_ratings(spark, ratings_path, csv_options), options.settings)
    scores = write_table(
        graph_precision_recall(graph, truth_pairs), output_dir, "pair_quality"
    )
    return _finalize_job(scores, scores.first().asDict(), start_time, output_dir)


def predict_ratings(
    spark: SparkSession,
    method: str,
    ratings_path: str,
    requests_path: str,
    output_dir: str,
    options: JobOptions = DEFAULT_OPTIONS,
) -> JobResult:
    """Hold out the requests, write predictions from one of `METHODS` and report error metrics."""
    start_time = time.monotonic()
    _validate_methods([method])
    split = _read_split(
        spark,
        ratings_path,
        requests_path,
        _with_quarantine_dir(options.csv, output_dir),
    )
    predictions = _predict(method, split, options)
    errors = attach_actuals(split.requests.join(predictions, PAIR, "left"), split.test)
    metrics, _ = run_concurrently(
        spark,
        lambda: accuracy_metrics(errors).first().asDict(),
        lambda: write_predictions(predictions, output_dir),
    )
    metrics["n_unpredicted"] = metrics["n_requests"] - metrics["n_predicted"]
    return _finalize_job(
        predictions, {"method": method, **metrics}, start_time, output_dir
    )


def compare_predictors(
    spark: SparkSession,
    methods: Sequence[str],
    ratings_path: str,
    requests_path: str,
    output_dir: str,
    options: JobOptions = DEFAULT_OPTIONS,
) -> JobResult:
    """Train several methods on the same ratings and evaluate on the requests they all predict."""
    start_time = time.monotonic()
    _validate_methods(methods)
    split = _read_split(
        spark,
        ratings_path,
        requests_path,
        _with_quarantine_dir(options.csv, output_dir),
    )
    predictions = {}
    durations = {}
    common_test = split.test
    for method in methods:
        method_start_time = time.monotonic()
        predictions[method] = _predict(method, split, options)
        durations[method] = _seconds_since(method_start_time)
        common_test = common_test.join(
            predictions[method].dropna(subset="prediction"), PAIR, "left_semi"
        )

    table = write_table(
        compare_methods(predictions, common_test), output_dir, "accuracy"
    )
    metrics = {row.method: row.asDict() for row in table.collect()}
    report = {
        "methods": [
            {**metrics[method], "seconds": durations[method]} for method in methods
        ]
    }
    return _finalize_job(table, report, start_time, output_dir)


def estimate_workload(
    spark: SparkSession,
    ratings_path: str,
    requests_path: str,
    output_dir: str,
    options: JobOptions = DEFAULT_OPTIONS,
) -> JobResult:
    """Count the comparisons each neighborhood method would make, ahead of a full run."""
    start_time = time.monotonic()
    split = _read_split(
        spark,
        ratings_path,
        requests_path,
        _with_quarantine_dir(options.csv, output_dir),
    )
    table = write_table(
        comparison_workload(split, options.settings), output_dir, "workload"
    )
    report = {"methods": [row.asDict() for row in sorted(table.collect())]}
    return _finalize_job(table, report, start_time, output_dir)


def _validate_methods(methods: Sequence[str]) -> None:
    if not methods or not set(methods) <= set(METHODS):
        raise ValueError(
            f"methods must be among {', '.join(METHODS)}, not {list(methods)}"
        )


def _with_quarantine_dir(csv_options: CsvOptions, output_dir: str) -> CsvOptions:
    return replace(
        csv_options,
        quarantine_dir=csv_options.quarantine_dir or f"{output_dir}/quarantine",
    )


def _read_split(
    spark: SparkSession, ratings_path: str, requests_path: str, csv_options: CsvOptions
) -> Holdout:
    ratings, requests = run_concurrently(
        spark,
        lambda: read_ratings(spark, ratings_path, csv_options),
        lambda: read_requests(spark, requests_path, csv_options),
    )
    return holdout(ratings, requests)


def _predict(method: str, split: Holdout, options: JobOptions) -> DataFrame:
    if method in NEIGHBOR_METHODS:
        return materialize(
            NEIGHBOR_METHODS[method](split.train, split.requests, options.settings)
        )
    return materialize(
        predict_als(split.train, split.requests, options.als, options.settings.clip)
    )


def _seconds_since(start_time: float) -> float:
    return round(time.monotonic() - start_time, 3)


def _finalize_job(
    df: DataFrame, metrics: dict[str, Any], start_time: float, output_dir: str
) -> JobResult:
    report = {**metrics, "seconds": _seconds_since(start_time)}
    write_json(df.sparkSession, f"{output_dir}/report.json", report)
    logger.info("finished %s: %s", output_dir, report)
    return JobResult(df, report)
