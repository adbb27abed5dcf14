"""Parquet table I/O. Each table in a data directory is a file or folder named `<table>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tastelink.files import file_size
from tastelink.session import prepare

LINE_SCHEMA = "line_id long, file_name string, line string"
SCHEMAS = {
    "ratings": "user_id long, item_id long, rating double, rated_at timestamp",
    "rating_requests": "user_id long, item_id long",
    "listed_pairs": "item_a long, item_b long",
    "rating_events": (
        "event_id long, user_id long, item_id long, rating double, withdrawn boolean, "
        "rated_at timestamp, received_at timestamp"
    ),
    "rating_lines": LINE_SCHEMA,
    "request_lines": LINE_SCHEMA,
    "pair_lines": LINE_SCHEMA,
}
FILES_PER_BATCH = 1000
# By default, Spark silently skips files more than a week older than the newest file.
MAX_FILE_AGE = "36500d"
SMALL_SCAN_MAX_FILES = 4
MIN_REPARTITION_BYTES = 2**19
MIN_SPLIT_BYTES = 2**22


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    reader = prepare(spark).read.schema(SCHEMAS[name])
    return repartition_small_scan(reader.parquet(table_path(data_dir, name)))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition input that is too small for Spark to split well but too large for one core."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    files = df.inputFiles()
    if len(files) >= min(cores, SMALL_SCAN_MAX_FILES):
        return df
    n_bytes = sum(file_size(spark, file) for file in files)
    if (
        not MIN_REPARTITION_BYTES
        < n_bytes
        < min(cores, SMALL_SCAN_MAX_FILES) * MIN_SPLIT_BYTES
    ):
        return df
    return df.repartition(cores, F.xxhash64(*df.columns[:2]))


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamReader:
    """Create a stream reader that processes files in arrival order, regardless of age."""
    reader = prepare(spark).readStream
    return reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table as a file stream."""
    # The file stream source rejects a single-file path but accepts a glob that matches it.
    pattern = table_path(data_dir, f"{{{name}}}")
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[name])
        .parquet(pattern)
    )


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write `df` as table `name` in `folder`, overwriting existing data, and read it back."""
    path = f"{folder}/{name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
