"""Versioned Parquet tables with atomic, idempotent batch writes.

Each batch is written to its own folder and becomes visible only once it has a commit marker. A job
that fails mid-write leaves the table unchanged, and replaying the last batch is a no-op. Each table
supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastelink.files import list_finished_folders, resolve_hadoop_path, mark_finished
from tastelink.operators.skew import lookup_join, top_k
from tastelink.scratch import materialize

BATCHES_PER_SNAPSHOT = 8
KEY_BUCKETS = 2**20
MOST_LISTED_BUCKETS = 20_000


class AppendTable:
    """An append-only table containing the rows of all committed batches.

    If `key` is set, rows are sorted by its hash bucket on write. Parquet dictionary filtering then
    lets `lookup` skip row groups that cannot contain the requested keys.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, key: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema)
        self.key = key
        self._written: set[int] = set()

    def _path(self, batch_id: int) -> str:
        return f"{self.folder}/batch-{batch_id:09d}"

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        names = list_finished_folders(self.spark, self.folder)
        return [int(name.removeprefix("batch-")) for name in names]

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or -1 if there is none."""
        return max(self.batches(), default=-1)

    def append(self, batch_id: int, rows: DataFrame) -> None:
        """Write and commit `rows` as `batch_id`. Replaying the last committed batch is a no-op."""
        last_batch_id = self.last_batch()
        if batch_id < last_batch_id:
            raise ValueError(
                f"{self.folder} is at batch {last_batch_id} and cannot take batch {batch_id}; "
                "it was written by another job, or the stream's checkpoint is lost"
            )
        if batch_id == last_batch_id:
            return
        rows = rows.select(*self.schema.names)
        if self.key:
            rows = rows.withColumn("key_bucket", _bucket(self.key))
            rows = rows.hint("rebalance", "key_bucket").sortWithinPartitions(
                "key_bucket"
            )
        rows.write.mode("overwrite").parquet(self._path(batch_id))
        mark_finished(self.spark, self._path(batch_id))
        self._written.add(batch_id)

    def read(
        self, batch_ids: Sequence[int] | None = None, where: str = "true"
    ) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        paths = [
            self._path(b) for b in (self.batches() if batch_ids is None else batch_ids)
        ]
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        file_schema = StructType([*self.schema]).add("key_bucket", "integer")
        return (
            self.spark.read.schema(file_schema)
            .parquet(*paths)
            .where(where)
            .drop("key_bucket")
        )

    def lookup(self, lookup_keys: DataFrame) -> DataFrame:
        """Return the rows whose `key` appears in `lookup_keys`."""
        return _lookup(lambda where: self.read(where=where), self.key, lookup_keys)

    def expire(self, before: int) -> None:
        """Delete batches older than `before`, but only those written by this instance."""
        for batch_id in sorted(b for b in self._written if b < before):
            file_system, path = resolve_hadoop_path(self.spark, self._path(batch_id))
            file_system.delete(path, True)
            self._written.remove(batch_id)


class UpsertTable:
    """A merge-on-read table with one row per key, stored as a change log and periodic snapshots.

    Each batch writes only changed rows. Reads merge the latest snapshot with the batches written
    since. History is retained back to the second most recent snapshot.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, keys: Sequence[str]
    ) -> None:
        self.keys = list(keys)
        self._changes = AppendTable(
            spark,
            f"{folder}/changes",
            f"{schema}, deleted boolean, batch long",
            keys[0],
        )
        self._snapshots = AppendTable(spark, f"{folder}/snapshots", schema, keys[0])

    def last_batch(self) -> int:
        """Return the latest batch ID, or -1 if the table has never been written."""
        return self._changes.last_batch()

    def oldest_batch(self) -> int:
        """Return the oldest batch ID whose state and subsequent changes are still readable."""
        return max(self._snapshots.batches()[:-1], default=-1)

    def changes(self, since: int) -> DataFrame:
        """Return the changes after batch `since`, with removed keys flagged as `deleted`."""
        self._require(since)
        batch_ids = [b for b in self._changes.batches() if b > since]
        return self._changes.read(batch_ids).drop("batch")

    def read(self, as_of: int | None = None, where: str = "true") -> DataFrame:
        """Read the table at batch `as_of` (default: latest). `where` may use only key columns."""
        as_of = self.last_batch() if as_of is None else as_of
        self._require(as_of)
        snapshot_ids = [b for b in self._snapshots.batches() if b <= as_of]
        batch_ids = [b for b in self._changes.batches() if b <= as_of]
        if snapshot_ids:
            base = self._snapshots.read(snapshot_ids[-1:], where)
            delta_ids = [b for b in batch_ids if b > snapshot_ids[-1]]
        else:
            base = self._kept(self._changes.read(batch_ids[:1], where))
            delta_ids = batch_ids[1:]
        if not delta_ids:
            return base
        changes = self._changes.read(delta_ids, where)
        latest = top_k(changes, self.keys, [F.desc("batch")], 1)
        return self._kept(latest).unionByName(
            base.join(changes, self.keys, "left_anti")
        )

    def lookup(self, lookup_keys: DataFrame, as_of: int | None = None) -> DataFrame:
        """Return the rows that match `lookup_keys` on the first key column."""
        return _lookup(lambda where: self.read(as_of, where), self.keys[0], lookup_keys)

    def upsert(
        self, batch_id: int, rows: DataFrame, replacing: DataFrame | None = None
    ) -> None:
        """Upsert `rows` and delete any keys in `replacing` that are missing from `rows`."""
        changes = rows.withColumn("deleted", F.lit(False))
        if replacing is not None:
            changes = changes.join(replacing.select(*self.keys), self.keys, "full")
        delta = changes.fillna({"deleted": True}).withColumn(
            "batch", F.lit(batch_id).cast("long")
        )
        self._changes.append(batch_id, delta)
        if batch_id - self._snapshots.last_batch() >= BATCHES_PER_SNAPSHOT:
            self._snapshots.append(batch_id, self.read(batch_id))
            oldest_batch_id = self.oldest_batch()
            self._snapshots.expire(before=oldest_batch_id)
            self._changes.expire(before=oldest_batch_id + 1)

    def _kept(self, changes: DataFrame) -> DataFrame:
        return changes.where(~F.col("deleted")).select(*self._snapshots.schema.names)

    def _require(self, batch_id: int) -> None:
        if batch_id < self.oldest_batch():
            raise ValueError(
                f"the history of {self._changes.folder} no longer has batch {batch_id}"
            )


def _bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), KEY_BUCKETS).cast("int")


def _lookup(
    read_fn: Callable[[str], DataFrame], key: str, lookup_keys: DataFrame
) -> DataFrame:
    """Look up rows by key, pushing down a bucket predicate unless its IN list would be too long."""
    keys = materialize(lookup_keys.select(key).distinct())
    buckets = [
        row[0] for row in keys.select(_bucket(key)).take(MOST_LISTED_BUCKETS + 1)
    ]
    predicate = (
        f"key_bucket IN ({', '.join(map(str, buckets))})" if buckets else "false"
    )
    rows = read_fn(predicate if len(buckets) <= MOST_LISTED_BUCKETS else "true")
    return lookup_join(rows, keys, key, "left_semi")
