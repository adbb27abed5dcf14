"""Streaming jobs that ingest ratings from raw CSV exports and the live change feed."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tastelink.config import NARROW_HASHES
from tastelink.functions.hashing import HashFamily, minhash
from tastelink.operators.ratings import has_ids
from tastelink.operators.skew import number_sorted_runs
from tastelink.parallel import run_concurrently
from tastelink.sources.csv_files import (
    RATING_LAYOUT,
    parse_lines,
    rejected_lines,
    valid_lines,
)
from tastelink.sources.versioned import AppendTable, UpsertTable
from tastelink.streaming.base import StreamJob
from tastelink.streaming.ledger import RatingLedger
from tastelink.streaming.views import LedgerView


class RatingFileLoader(StreamJob):
    """Appends valid lines from incoming exports to a typed log and quarantines the rest.

    The input is either stored lines that already have a `line_id`, or `text_lines` output for CSV
    files, which is numbered per file. Headers are rejected like any other invalid line.
    """

    name = "rating_log"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        lineage = "line_id long, file_name string"
        self.log = AppendTable(
            spark,
            f"{folder}/rating_log",
            f"{lineage}, user_id long, item_id long, rating double",
        )
        self.quarantine = AppendTable(
            spark,
            f"{folder}/quarantine/arriving_lines",
            f"{lineage}, reason string, line string",
        )

    def receive(self, batch_df: DataFrame) -> DataFrame:
        if "line_id" not in batch_df.columns:
            batch_df = number_sorted_runs(batch_df, ["file_name"], ["split"], "line_id")
        return super().receive(batch_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch_df, RATING_LAYOUT, header=False)
        self.quarantine.append(batch_id, rejected_lines(parsed))
        self.log.append(batch_id, valid_lines(parsed))

    def result(self) -> DataFrame:
        return self.log.read()


class CurrentRatings(StreamJob):
    """Merges the change feed into a ledger and keeps its materialized views in sync."""

    name = "ledger"

    def __init__(
        self, spark: SparkSession, folder: str, views: Sequence[LedgerView] = ()
    ) -> None:
        super().__init__(spark, folder)
        self.ledger = RatingLedger(spark, folder)
        self.views = views

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        # Backfill any views added since the last run before processing new input.
        self._update_views()
        return super().start(stream, interval)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.ledger.merge(batch_df, batch_id)
        self._update_views()

    def _update_views(self) -> None:
        run_concurrently(
            self.spark, *[partial(view.follow, self.ledger) for view in self.views]
        )

    def result(self) -> DataFrame:
        return self.ledger.current()


class SignatureIndex(StreamJob):
    """Maintains a MinHash signature per item over all users who have ever rated it.

    A minimum is unaffected by ordering or duplicates, so the signature is the only state needed.
    """

    name = "live_signatures"

    def __init__(
        self, spark: SparkSession, folder: str, hash_family: HashFamily = NARROW_HASHES
    ) -> None:
        super().__init__(spark, folder)
        self.family = hash_family
        self.table = UpsertTable(
            spark,
            f"{folder}/live_signatures",
            "item_id long, signature array<long>",
            ["item_id"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        ratings = stream.where(has_ids() & ~F.col("withdrawn"))
        signature = minhash(F.col("user_id"), self.family).alias("signature")
        return ratings.groupBy("item_id").agg(signature)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.table.read()
