"""Find similar items, predict ratings and keep both current, on Spark."""

from __future__ import annotations

import inspect
import json
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tastelink.config import PRESETS, AlsSettings
from tastelink.jobs import csv_jobs
from tastelink.plans.catalog import named_queries
from tastelink.session import session_builder
from tastelink.sources.csv_files import CsvOptions, text_lines
from tastelink.sources.tables import SCHEMAS, create_file_stream_reader, write_table
from tastelink.streaming.base import StreamJob
from tastelink.streaming.ratings import CurrentRatings, RatingFileLoader
from tastelink.streaming.views import Factors, ItemWeights, SimilarPairs, UserMeans

Report = dict[str, Any]
CommandHandler = Callable[[SparkSession, Namespace], Report]

VIEWS = {view.name: view for view in (UserMeans, SimilarPairs, ItemWeights, Factors)}


def load_ratings(spark: SparkSession, args: Namespace) -> Report:
    """Store a ratings CSV as a typed table."""
    return csv_jobs.load_ratings(
        spark, args.ratings, args.output, _build_job_options(args)
    ).report


def load_requests(spark: SparkSession, args: Namespace) -> Report:
    """Store a requests CSV as a typed table."""
    return csv_jobs.load_requests(
        spark, args.requests, args.output, _build_job_options(args)
    ).report


def similar_items(spark: SparkSession, args: Namespace) -> Report:
    """Write the item pairs with nearly the same audience."""
    return csv_jobs.find_similar_items(
        spark, args.ratings, args.output, _build_job_options(args)
    ).report


def check_pairs(spark: SparkSession, args: Namespace) -> Report:
    """Report the precision and recall of the similar pairs against a list of true ones."""
    paths = args.ratings, args.pairs, args.output
    return csv_jobs.check_similar_items(spark, *paths, _build_job_options(args)).report


def predict(spark: SparkSession, args: Namespace) -> Report:
    """Predict the requested ratings from all others, and report the error."""
    paths = args.ratings, args.requests, args.output
    return csv_jobs.predict_ratings(
        spark, args.method, *paths, _build_job_options(args)
    ).report


def compare(spark: SparkSession, args: Namespace) -> Report:
    """Compare prediction methods on the requests that all of them answer."""
    paths = args.ratings, args.requests, args.output
    return csv_jobs.compare_predictors(
        spark, args.methods, *paths, _build_job_options(args)
    ).report


def workload(spark: SparkSession, args: Namespace) -> Report:
    """Count the comparisons that each neighbour method would make for the requests."""
    paths = args.ratings, args.requests, args.output
    return csv_jobs.estimate_workload(spark, *paths, _build_job_options(args)).report


def watch_ratings(spark: SparkSession, args: Namespace) -> Report:
    """Load the ratings CSV files that arrive in a folder into a typed log."""
    stream = text_lines(create_file_stream_reader(spark), args.folder)
    return _run_stream(RatingFileLoader(spark, args.output), stream, args.interval)


def follow_events(spark: SparkSession, args: Namespace) -> Report:
    """Keep ratings, and views of them, current from the event files that arrive in a folder."""
    stream = (
        create_file_stream_reader(spark)
        .schema(SCHEMAS["rating_events"])
        .parquet(args.folder)
    )
    views = [VIEWS[name](spark, args.output) for name in args.views]
    return _run_stream(CurrentRatings(spark, args.output, views), stream, args.interval)


def query(spark: SparkSession, args: Namespace) -> Report:
    """Run a named query over a folder of Parquet tables, and store its result."""
    run = named_queries()[args.name]
    offered = {"output_dir": args.output, "seed": args.seed}
    accepted = inspect.signature(run).parameters
    rows = run(
        spark, args.data, **{key: offered[key] for key in offered.keys() & accepted}
    )
    return {
        "query": args.name,
        "n_rows": write_table(rows, args.output, "result").count(),
    }


def _run_stream(job: StreamJob, stream: DataFrame, interval: str | None) -> Report:
    job.start(stream, interval).awaitTermination()
    return {"n_rows": job.result().count()}


def _build_job_options(args: Namespace) -> csv_jobs.JobOptions:
    def given(*names: str) -> dict[str, Any]:
        values = {name: getattr(args, name, None) for name in names}
        return {name: value for name, value in values.items() if value is not None}

    preset = PRESETS[getattr(args, "preset", "classic")]
    banding = replace(preset.banding, **given("bands", "rows"))
    return csv_jobs.JobOptions(
        settings=replace(preset, banding=banding, **given("threshold", "k", "clip")),
        als=AlsSettings(**given("rank", "iterations", "reg", "seed")),
        csv=CsvOptions(header=not args.no_header, strict=args.strict),
    )


def build_parser() -> ArgumentParser:
    """The parser for all commands."""
    csv = ArgumentParser(add_help=False)
    csv.add_argument("--no-header", action="store_true", help="the first line is data")
    csv.add_argument(
        "--strict", action="store_true", help="fail on a line that cannot be read"
    )

    search = ArgumentParser(add_help=False, parents=[csv])
    search.add_argument("--preset", choices=PRESETS, default="classic")
    search.add_argument(
        "--threshold", type=float, help="least Jaccard of a similar pair"
    )
    search.add_argument("--bands", type=int, help="signature bands to compare")
    search.add_argument("--rows", type=int, help="signature entries per band")

    models = ArgumentParser(add_help=False, parents=[search])
    models.add_argument("--k", type=int, help="neighbourhood size of item_cf_top_k")
    models.add_argument(
        "--clip", type=float, nargs=2, metavar=("LOW", "HIGH"), help="rating scale"
    )
    models.add_argument("--rank", type=int, help="factors per user and item")
    models.add_argument(
        "--iterations", type=int, help="training passes of the factor model"
    )
    models.add_argument("--reg", type=float, help="regularisation of the factor model")
    models.add_argument("--seed", type=int, help="seed of the factor model")

    streams = ArgumentParser(add_help=False)
    streams.add_argument(
        "--interval", help="keep running, with a batch every e.g. '5 minutes'"
    )

    parser = ArgumentParser(prog="tastelink", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def add(
        run: CommandHandler, inputs: str, *parents: ArgumentParser
    ) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, parents=parents)
        command.set_defaults(run=run)
        for argument in (*inputs.split(), "output"):
            choices = named_queries() if argument == "name" else None
            command.add_argument(argument, choices=choices, metavar=argument.upper())
        return command

    add(load_ratings, "ratings", csv)
    add(load_requests, "requests", csv)
    add(similar_items, "ratings", search)
    add(check_pairs, "ratings pairs", search)
    add(predict, "ratings requests", models).add_argument(
        "--method", choices=csv_jobs.METHODS, required=True
    )
    add(compare, "ratings requests", models).add_argument(
        "--methods", choices=csv_jobs.METHODS, nargs="+", default=csv_jobs.METHODS
    )
    add(workload, "ratings requests", search)
    add(watch_ratings, "folder", streams)
    add(follow_events, "folder", streams).add_argument(
        "--views", choices=VIEWS, nargs="+", default=[]
    )
    add(query, "name data").add_argument("--seed", type=int, default=AlsSettings.seed)
    commands.add_parser("list", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and print its report as JSON."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, run in named_queries().items():
            print(f"{name:27}{run.__doc__}")
        return 0
    try:
        report = args.run(
            session_builder(f"tastelink {args.command}").getOrCreate(), args
        )
    except (ValueError, AnalysisException) as error:
        print(f"tastelink: {error}", file=sys.stderr)
        return 1
    print(json.dumps(report, indent=2))
    return 0
