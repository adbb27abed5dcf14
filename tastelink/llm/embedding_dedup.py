"""Near-duplicate vector detection using inverted lists of product-quantised codes (IVF-PQ).

Each distinct vector is a member of its nearest list and probes enough lists to reach the target
recall. Table lookups bound its distance to each member of a probed list, and the remaining
candidates are verified by exact cosine similarity. A pair is missed only if neither vector probes
the other's list. Screening runs on codes first, so full vectors are shuffled together only where
there are candidates to rerank.

Pairs never leave a task: each bounded-size tile returns link counts and a spanning forest. Vectors
within half the threshold angle of the same anchor are all linked with each other, so links within
such a dense cluster (the `crowd` column) are counted without pairwise comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastelink.llm.batches import lengths_to_offsets
from tastelink.llm.code_screening import VISITORS_PER_STEP, screen
from tastelink.llm.frames import (
    null_safe_lookup_join,
    bounded_sample,
    propagate_component_min,
)
from tastelink.llm.product_quantizer import (
    TOLERANCE,
    CoarseQuantizer,
    Codebooks,
    Index,
    code_matrix,
    lists_to_matrix,
    rescale_vectors,
    unit_vectors,
)
from tastelink.operators.skew import lookup_join
from tastelink.scratch import materialize

TRAINING_VECTORS = 16_384
CALIBRATION_VECTORS = 4096
TILE_MEMBERS = 8192
TILE_VISITORS = 16_384
ROWS_PER_TASK = 100_000
CROWDED_LIST = 128
MOST_ANCHORS = 1024
NO_CROWD = -1
TALLY_SCHEMA = "node long, n_links long, root long"


def embedding_groups(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.97,
    sample_size: int = TRAINING_VECTORS,
    seed: int = 0,
) -> DataFrame:
    """Group near-duplicate vectors into connected components.

    Returns one row per vector: `vec_id`, `n_links`, `component_id` (minimum reachable id) and
    `kept`.

    Vectors are linked only if their double-precision cosine similarity is at least `threshold`.
    The index is trained on at most `sample_size` vectors but contains all of them. It probes
    enough lists to reach `recall` for pairs exactly at the threshold, with higher recall for
    closer pairs; a `recall` of 1 finds every pair.

    An `embedding` that is null, empty or zero, or has a null or non-finite component, has no
    links, and vectors of different dimensions are never linked. Duplicate rows link to each other.
    Null ids sort last. Extra columns are ignored, and empty input gives empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    is_valid = F.expr(
        "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    )
    digest = F.expr(
        "struct(xxhash64(embedding) AS low, xxhash64(1, embedding) AS high)"
    )
    sort_key = F.struct(F.isnull("vec_id").alias("unnamed"), "vec_id")
    rows = vectors.select(
        "vec_id", "embedding", F.when(is_valid, digest).alias("digest")
    )
    distinct = materialize(
        rows.where(is_valid)
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
        .select("embedding", "copies", digest.alias("digest"), sort_key.alias("least"))
        .withColumns(
            {"width": F.size("embedding"), "node": F.monotonically_increasing_id()}
        )
    )

    partial_stats = [
        distinct.selectExpr("node", "copies - 1 AS n_links", "node AS root")
    ]
    for dim, n_vectors in (
        distinct.groupBy("width").count().where("count > 1").collect()
    ):
        same_dim = distinct.where(F.col("width") == dim)
        index = _fit_index(same_dim, n_vectors, threshold, recall, sample_size, seed)
        entries = materialize(
            _index_entries(same_dim, index, _sample_anchors(same_dim, n_vectors, index))
        )
        partial_stats += [
            _search_tiles(entries, n_vectors, index),
            _link_dense_clusters(entries),
        ]
    link_stats = materialize(reduce(DataFrame.union, partial_stats))

    links = materialize(
        link_stats.where("node != root").selectExpr("node AS a", "root AS b")
    )
    link_counts = link_stats.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = propagate_component_min(
        distinct.select("node", "digest", "least"), links
    )
    labelled = null_safe_lookup_join(
        rows.drop("embedding"), components.join(link_counts, "node"), ["digest"], "left"
    )
    component_id = F.coalesce("least.vec_id", "vec_id")
    return labelled.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def _fit_index(
    vectors: DataFrame,
    n_vectors: int,
    threshold: float,
    recall: float,
    sample_size: int,
    seed: int,
) -> Index:
    rng = np.random.default_rng(seed)
    sample_table = (
        bounded_sample(vectors, "digest", sample_size).select("embedding").toArrow()
    )
    sample = unit_vectors(lists_to_matrix(sample_table["embedding"]))
    quantizer = CoarseQuantizer.fit(sample, math.sqrt(n_vectors), rng)
    sample = sample[:CALIBRATION_VECTORS]
    codebooks = Codebooks.fit(
        quantizer.residuals(sample, quantizer.nearest(sample, 1)[:, 0]), rng
    )
    n_probes = quantizer.sufficient_probes(sample, threshold, recall, rng)
    return Index(quantizer, codebooks, n_probes, threshold)


def _sample_anchors(vectors: DataFrame, n_vectors: int, index: Index) -> np.ndarray:
    """Sample one anchor per oversized list, as a random member is likely in its dense cluster."""
    quantizer = index.lists

    def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            list_ids = quantizer.nearest(
                unit_vectors(lists_to_matrix(batch["embedding"])), 1
            )[:, 0]
            yield batch.set_column(1, "list", pa.array(list_ids))

    rows = vectors.select("embedding", F.lit(None).cast("int").alias("list"))
    anchors = (
        rows.mapInArrow(assign_lists, rows.schema)
        .groupBy("list")
        .agg(
            F.count("*").alias("size"),
            F.expr("min_by(embedding, xxhash64(embedding)) AS one"),
        )
        .where(F.col("size") > max(CROWDED_LIST, 2 * n_vectors / len(quantizer)))
        .orderBy(F.desc("size"), "list")
        .limit(MOST_ANCHORS)
        .toArrow()["one"]
    )
    if not len(anchors):
        return np.empty((0, 2 * quantizer.halves.shape[2]), np.float32)
    return unit_vectors(lists_to_matrix(anchors))


def _index_entries(vectors: DataFrame, index: Index, anchors: np.ndarray) -> DataFrame:
    """Add each vector's `probes`, residual `code`, quantisation `error` and cluster columns.

    `crowd` is the vector's dense cluster, if any. `near_crowds` lists the other clusters it may
    link with, according to the triangle inequality.
    """
    max_angle = math.acos(index.threshold)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            normalized = unit_vectors(lists_to_matrix(batch["embedding"]))
            probes = index.lists.nearest(normalized, index.n_probes)
            codes, errors = index.codebooks.encode(
                index.lists.residuals(normalized, probes[:, 0])
            )
            cosines = normalized @ anchors.T
            in_cluster = np.pad(
                cosines >= math.cos(max_angle / 2) + TOLERANCE, [(0, 0), (1, 0)]
            )
            cluster_ids = (in_cluster.argmax(axis=1) + NO_CROWD).astype(np.int32)
            is_near = cosines >= math.cos(1.5 * max_angle) - TOLERANCE
            is_near &= cluster_ids[:, None] != np.arange(len(anchors))
            new_columns = {
                "probes": pa.array(list(probes)),
                "code": pa.array(map(bytes, codes), pa.binary()),
                "error": errors,
                "crowd": cluster_ids,
                "near_crowds": pa.ListArray.from_arrays(
                    lengths_to_offsets(is_near.sum(axis=1)),
                    is_near.nonzero()[1].astype(np.int32),
                ),
            }
            yield pa.record_batch(
                [*batch.columns, *new_columns.values()],
                [*batch.schema.names, *new_columns],
            )

    rows = vectors.select("node", "copies", "embedding")
    extra_ddl = (
        "probes array<int>, code binary, error float, crowd int, near_crowds array<int>"
    )
    return rows.mapInArrow(encode, f"{rows.schema.toDDL()}, {extra_ddl}")


def _link_dense_clusters(entries: DataFrame) -> DataFrame:
    members = entries.where(F.col("crowd") != NO_CROWD).select(
        "node", "copies", "crowd"
    )
    clusters = members.groupBy("crowd").agg(
        F.sum("copies").alias("all"), F.min("node").alias("root")
    )
    return lookup_join(members, clusters, "crowd").selectExpr(
        "node", "`all` - copies", "root"
    )


def _members_and_probes(
    entries: DataFrame, n_vectors: int, index: Index
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate members and probes for each `list` and `part`.

    Each dense cluster forms its own `part`, probed only by vectors near that cluster. All other
    members and probes must pass code screening.
    """
    screened = screen(
        entries.withColumn("is_member", F.col("crowd") == NO_CROWD), n_vectors, index
    )
    candidates = materialize(
        entries.join(materialize(screened), "node", "left").where(
            f"visits IS NOT NULL OR crowd != {NO_CROWD} OR size(near_crowds) > 0"
        )
    )
    vector_cols = ["node", "copies", "embedding"]
    members = candidates.where(f"is_sought OR crowd != {NO_CROWD}").selectExpr(
        *vector_cols, "probes", "code", "error", "probes[0] AS list", "crowd AS part"
    )
    queries = candidates.withColumn("home", F.col("probes")[0])
    list_probes = queries.selectExpr(
        *vector_cols, "home", f"{NO_CROWD} AS part", "visits"
    )
    clusters = members.where(F.col("part") != NO_CROWD).groupBy("part")
    cluster_lists = materialize(clusters.agg(F.collect_set("list").alias("lists")))
    neighbors = queries.select(
        *vector_cols, "home", "probes", F.explode("near_crowds").alias("part")
    )
    cluster_probes = lookup_join(neighbors, cluster_lists, "part").select(
        *vector_cols, "home", "part", F.array_intersect("probes", "lists")
    )
    return members, list_probes.union(cluster_probes).withColumn(
        "list", F.explode("visits")
    ).drop("visits")


def _search_tiles(entries: DataFrame, n_vectors: int, index: Index) -> DataFrame:
    """Split each list's members and queries into blocks and search each block pair as a tile."""
    list_members, probes = _members_and_probes(entries, n_vectors, index)
    grid = materialize(
        list_members.unionByName(probes, True)
        .groupBy("list", "part")
        .agg(F.count("error").alias("n_members"), F.count("home").alias("n_visitors"))
        .where("n_members > 0 AND n_visitors > 0")
        .withColumn("row", F.ceil(F.col("n_members") / TILE_MEMBERS))
        .withColumn("column", F.ceil(F.col("n_visitors") / TILE_VISITORS))
    )
    n_rows = (
        grid.agg(F.expr("sum(n_members * column + n_visitors * row)")).first()[0] or 0
    )
    grid = grid.drop("n_members", "n_visitors")

    def assign_tiles(df: DataFrame, hash_col: str, replicate_col: str) -> DataFrame:
        return df.withColumn(
            hash_col, F.pmod(F.xxhash64("node"), F.col(hash_col))
        ).withColumn(
            replicate_col, F.explode(F.sequence(F.lit(0), F.col(replicate_col) - 1))
        )

    members, queries = (
        lookup_join(side, grid, ["list", "part"]) for side in (list_members, probes)
    )
    rows = assign_tiles(members, "row", "column").unionByName(
        assign_tiles(queries, "column", "row"), True
    )
    tile_keys = ["list", "part", "row", "column"]
    parallelism = entries.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, math.ceil(n_rows / ROWS_PER_TASK))
    tiles = rows.repartition(n_partitions, *tile_keys).groupBy(*tile_keys)
    return tiles.applyInArrow(
        lambda table: _aggregate_tile_links(table, index), TALLY_SCHEMA
    )


def _aggregate_tile_links(tile: pa.Table, index: Index) -> pa.Table:
    """Return each linked node's link count and minimum reachable node within this tile."""
    is_member = tile["code"].is_valid().to_numpy()
    nodes, first_rows, node_indices = np.unique(
        tile["node"], return_index=True, return_inverse=True
    )
    copies = tile["copies"].to_numpy()[first_rows]
    n_links = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for member_rows, query_rows in _tile_links(
        tile.filter(is_member), tile.filter(~is_member), index
    ):
        a = node_indices[is_member][member_rows]
        b = node_indices[~is_member][query_rows]
        np.add.at(
            n_links, np.concatenate([a, b]), np.concatenate([copies[b], copies[a]])
        )
        while (roots[a] != roots[b]).any():
            np.minimum.at(
                roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
            )
            while (roots != roots[roots]).any():
                roots = roots[roots]
    return pa.table({"node": nodes, "n_links": n_links, "root": nodes[roots]}).filter(
        n_links > 0
    )


def _tile_links(
    members: pa.Table, visitors: pa.Table, index: Index
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of linked `members` and query vectors (`visitors`).

    If two vectors probe each other's lists, only one direction reports the pair.
    """
    if not (len(members) and len(visitors)):
        return
    codes = code_matrix(members["code"])
    errors = members["error"].to_numpy()
    member_vectors = rescale_vectors(lists_to_matrix(members["embedding"]))
    query_vectors = rescale_vectors(lists_to_matrix(visitors["embedding"]))
    unit_queries = unit_vectors(query_vectors)
    list_id = members["list"][0].as_py()
    probes = lists_to_matrix(members["probes"])
    query_lists = visitors["home"].to_numpy()
    member_nodes = members["node"].to_numpy()
    query_nodes = visitors["node"].to_numpy()
    pairs_per_step = 2**21 // member_vectors.shape[1] + 1

    for start in range(0, len(visitors), VISITORS_PER_STEP):
        query_batch = unit_queries[start : start + VISITORS_PER_STEP]
        candidates = np.argwhere(
            index.may_link(codes, errors, query_batch, list_id)
        ) + [0, start]
        for pair_start in range(0, len(candidates), pairs_per_step):
            m, q = candidates[pair_start : pair_start + pairs_per_step].T
            should_emit = (query_nodes[q] < member_nodes[m]) | (
                probes[m] != query_lists[q, None]
            ).all(axis=1)
            m, q = m[should_emit], q[should_emit]
            a, b = member_vectors[m], query_vectors[q]
            cosines = np.vecdot(a, b) / (
                np.sqrt(np.vecdot(a, a)) * np.sqrt(np.vecdot(b, b))
            )
            yield m[cosines >= index.threshold], q[cosines >= index.threshold]
