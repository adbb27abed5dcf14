"""Substring deduplication using the compacted De Bruijn graph of a corpus.

Each window of k words is an edge from the node for its first k - 1 words to the node for its last
k - 1 words. Between two branching nodes, repeated edges form a path that each text traverses either
completely or not at all. A path's earliest occurrence therefore contains the earliest occurrence of
each of its windows, and all its other occurrences can be removed.

1. Use minimizers to prune most nodes that occur only once, with no false negatives.
2. Hash-partition the remaining nodes into buckets to find the branching nodes (as in Minkin et al.,
   "TwoPaCo", 2017). Only edges incident to these nodes are emitted as rows.
3. Join first edges to last edges to compact each path into one row, regardless of its length.
4. Read each path at its source position and join it to the shards that contain its first edge.
   Each shard verifies that the words match before removing them.

Each shard deduplicates its minimizers, nodes and edges before emitting them. The text is shuffled
once, and every pass reuses that shuffle output.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tastelink.llm import de_bruijn
from tastelink.llm.de_bruijn import CLOSES, EDGE_SCHEMA, OPENS, MESSAGE_SCHEMA, Shard
from tastelink.operators.skew import lookup_join

SHARD_BYTES = 2**22
PATH_SCHEMA = "source_shard int, place long, length long, digest binary"
RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "removed array<struct<start: long, end: long>>"
)


def remove_repeated_passages(
    documents: DataFrame, window: int = 20, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also occurs earlier in the input.

    Occurrences are ordered by `doc_id`, then by start position. Returns each row's `doc_id`,
    remaining `text` with whitespace preserved, `n_words`, `n_removed`, and the `removed` spans as
    end-exclusive word offsets.

    Null text is treated as empty. Null ids sort last. Rows with the same id are separate documents
    ordered by text, so a repeated row counts as a duplicate. Extra columns are ignored, and empty
    input produces empty output.
    """
    if window < 2:
        raise ValueError("a window needs at least two words")
    texts = documents.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
    n_shards = math.ceil(total_bytes / shard_bytes)
    n_partitions = max(n_shards, documents.sparkSession.sparkContext.defaultParallelism)

    def repartition_and_group(df: DataFrame, key: str) -> GroupedData:
        return df.repartition(n_partitions, key).groupBy(key)

    shard_id = F.pmod(F.xxhash64("doc_id"), n_shards).cast("int")
    shards = repartition_and_group(texts.withColumn("home", shard_id), "home")

    def map_buckets(func: Callable[..., pa.Table], messages: DataFrame) -> DataFrame:
        return repartition_and_group(messages, "receiver").applyInArrow(
            lambda key, rows: func(key[0].as_py(), rows), MESSAGE_SCHEMA
        )

    def map_shards(
        func: Callable[..., pa.Table], messages: DataFrame, schema: str
    ) -> DataFrame:
        return shards.cogroup(repartition_and_group(messages, "receiver")).applyInArrow(
            lambda key, docs, rows: func(key[0].as_py(), Shard(docs, window), rows),
            schema,
        )

    minimizers = shards.applyInArrow(
        lambda key, docs: de_bruijn.emit_minimizers(
            key[0].as_py(), Shard(docs, window), n_shards
        ),
        MESSAGE_SCHEMA,
    )
    shared = map_buckets(de_bruijn.shared_minimizers, minimizers)
    nodes = map_shards(
        partial(de_bruijn.offer_nodes, n_buckets=n_shards), shared, MESSAGE_SCHEMA
    )
    branching = map_buckets(de_bruijn.branching_nodes, nodes)
    edges = _find_repeated_edges(
        map_shards(de_bruijn.junction_edges, branching, EDGE_SCHEMA)
    )
    paths = map_shards(
        de_bruijn.spell_paths, _compact_paths(edges, window), PATH_SCHEMA
    )
    first_edges = edges.where(f"role & {OPENS} > 0").drop("source_doc", "role")
    candidate_paths = lookup_join(first_edges, paths, ["place", "source_shard"])
    return map_shards(de_bruijn.cut_paths, candidate_paths, RESULT_SCHEMA)


def _find_repeated_edges(edges: DataFrame) -> DataFrame:
    """Return each repeated edge with its earliest position, once per shard that contains it."""
    edge_window = Window.partitionBy("node", "edge")
    earliest = F.min(F.struct(F.isnull("doc_id"), "doc_id", "place", "shard")).over(
        edge_window
    )
    return (
        edges.withColumns({"source": earliest, "n": F.sum("n").over(edge_window)})
        .where("n > 1")
        .selectExpr(
            "source.shard AS source_shard",
            "source.doc_id AS source_doc",
            "source.place",
            "edge",
            "role",
            "shard AS receiver",
        )
    )


def _compact_paths(edges: DataFrame, window: int) -> DataFrame:
    """Return the source position and `length` in words of each non-branching repeated path.

    Paths are edge-disjoint, so within a source document the n-th start pairs with the n-th end.
    """
    sources = edges.where("receiver = source_shard").withColumn(
        "document", F.struct("source_doc")
    )
    rank = (
        F.row_number()
        .over(Window.partitionBy("document").orderBy("place"))
        .alias("nth")
    )
    starts = sources.where(f"role & {OPENS} > 0").select(
        "document", rank, "receiver", "place"
    )
    ends = sources.where(f"role & {CLOSES} > 0").select(
        "document", rank, F.expr("place AS last")
    )
    paths = starts.join(ends, ["document", "nth"])
    return paths.selectExpr("receiver", "place", f"last - place + {window} AS length")
