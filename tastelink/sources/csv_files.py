"""Readers for positional CSV exports of ratings, requests and item pairs.

Lines are read as text and parsed with column expressions. Unlike Spark's CSV reader, this preserves
each line's position and raw text. Both are required: deduplication keeps the last line for each
pair, and rejected lines are returned to the sender unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tastelink.functions.text import parse_id, parse_rating, split_fields
from tastelink.operators.ratings import PAIR
from tastelink.operators.skew import number_sorted_runs
from tastelink.scratch import materialize
from tastelink.sources.tables import LINE_SCHEMA, repartition_small_scan, write_table

HEADER = "header"


class RejectedLineError(ValueError):
    """Raised when a line fails to parse in strict mode."""


@dataclass(frozen=True)
class Field:
    """A column name, its parser, and the rejection reason to report if parsing fails."""

    name: str
    parse: Callable[[Column], Column]
    fault: str


@dataclass(frozen=True)
class Layout:
    """The expected leading fields of a CSV export. Extra trailing fields are ignored."""

    name: str
    fields: Sequence[Field]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]


_USER = Field("user_id", parse_id, "bad_user")
_ITEM = Field("item_id", parse_id, "bad_item")
RATING_LAYOUT = Layout(
    "rating_lines", (_USER, _ITEM, Field("rating", parse_rating, "bad_rating"))
)
REQUEST_LAYOUT = Layout("request_lines", (_USER, _ITEM))
PAIR_LAYOUT = Layout(
    "pair_lines",
    (Field("item_a", parse_id, "bad_item"), Field("item_b", parse_id, "bad_item")),
)


@dataclass(frozen=True)
class CsvOptions:
    """Options for reading CSV exports.

    Attributes:
        header: Treat the first line as a header and drop every line with the same fields.
        strict: Raise if any line is rejected, after writing the quarantine table.
        quarantine_dir: Output directory for rejected lines, with one table per export.
    """

    header: bool = True
    strict: bool = False
    quarantine_dir: str | None = None


DEFAULT_CSV = CsvOptions()


def text_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read each `line` of the text files at `path`, with its `file_name` and `split` offset."""
    return reader.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("line"),
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob as `line_id`, `file_name` and `line`, in file name order.

    A path ending in `.parquet` is read as a table that already has this schema.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(LINE_SCHEMA).parquet(path)
    lines = number_sorted_runs(
        text_lines(spark.read, path), [], ["file_name", "split"], "line_id"
    )
    return lines.select("line_id", "file_name", "line")


def parse_lines(lines: DataFrame, layout: Layout, header: bool) -> DataFrame:
    """Parse non-header lines into typed columns. Rejected lines have `reason` and `line` set."""
    tokenized = repartition_small_scan(lines).withColumn(
        "fields", split_fields(F.col("line"))
    )
    typed = tokenized.withColumns(
        {
            field.name: field.parse(F.get("fields", i))
            for i, field in enumerate(layout.fields)
        }
    )
    reasons = [
        F.when(F.col(field.name).isNull(), field.fault) for field in layout.fields
    ]
    if header:
        reasons.insert(0, F.when(F.col("fields") == _first_fields(lines), HEADER))
    parsed = typed.withColumn("reason", F.coalesce(*reasons)).select(
        "line_id",
        "file_name",
        *layout.columns,
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
    )
    return materialize(parsed).where(~F.col("reason").eqNullSafe(HEADER))


def _first_fields(lines: DataFrame) -> Column:
    first_row = (
        lines.orderBy("line_id").limit(1).select(split_fields(F.col("line"))).first()
    )
    return F.lit(first_row[0] if first_row else None).cast("array<string>")


def valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the valid rows from `parse_lines`."""
    return parsed.where(F.col("reason").isNull()).drop("reason", "line")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected rows from `parse_lines`, each with its first error and raw text."""
    is_blank = split_fields(F.col("line")) == F.lit([""])
    reason = F.when(is_blank, "blank").otherwise(F.col("reason")).alias("reason")
    return parsed.where(F.col("reason").isNotNull()).select(
        "line_id", "file_name", reason, "line"
    )


def _read_valid(
    spark: SparkSession, path: str, layout: Layout, options: CsvOptions
) -> DataFrame:
    parsed = parse_lines(read_lines(spark, path), layout, options.header)
    rejected = rejected_lines(parsed)
    if options.quarantine_dir:
        write_table(rejected, options.quarantine_dir, layout.name)
    if options.strict and (first := rejected.orderBy("line_id").first()):
        raise RejectedLineError(
            f"input line {first.line_id}, in {first.file_name}: {first.reason}: {first.line!r}"
        )
    return valid_lines(parsed)


def read_ratings(
    spark: SparkSession, path: str, options: CsvOptions = DEFAULT_CSV
) -> DataFrame:
    """Read ratings, keeping the last valid `rating` for each (`user_id`, `item_id`)."""
    lines = _read_valid(spark, path, RATING_LAYOUT, options)
    return lines.groupBy(*PAIR).agg(F.max_by("rating", "line_id").alias("rating"))


def read_requests(
    spark: SparkSession, path: str, options: CsvOptions = DEFAULT_CSV
) -> DataFrame:
    """Read the distinct user-item pairs to predict, with each pair's line count in `n_lines`."""
    lines = _read_valid(spark, path, REQUEST_LAYOUT, options)
    return lines.groupBy(*PAIR).agg(F.count("*").alias("n_lines"))


def read_truth_pairs(
    spark: SparkSession, path: str, options: CsvOptions = DEFAULT_CSV
) -> DataFrame:
    """Read the distinct (`item_a`, `item_b`) pairs, as written, from a headerless pair list."""
    lines = _read_valid(spark, path, PAIR_LAYOUT, replace(options, header=False))
    return lines.select(*PAIR_LAYOUT.columns).distinct()
