"""Near-duplicate document detection using SimHash and deletion-variant signatures.

If two fingerprints differ in at most k bits and are split into k // 2 + 1 segments, some segment
differs in at most one bit (Zhang et al., "HmSearch", 2013). They therefore share either a segment
or a variant of it with one bit deleted. Using fewer, longer segments gives much smaller buckets
than the k + 1 segments that exact matching would require.

The input to each step is deduplicated: documents are reduced to distinct fingerprints, and
fingerprints to distinct segment values. Each variant matches at most two segment values.
"""

from __future__ import annotations

from functools import reduce
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastelink.llm.batches import map_text_chunks, positions_within_groups
from tastelink.llm.frames import null_safe_lookup_join, propagate_component_min
from tastelink.llm.words import Words
from tastelink.operators.skew import lookup_join, top_k
from tastelink.scratch import materialize

BITS = 64
SHINGLE_SEED = 42
LARGEST_JOINED_BUCKET = 512


def simhash_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `fingerprint`, `component_id` and `is_first` per document.

    Documents are connected if their fingerprints are within Hamming distance `max_distance`; the
    search is exact. `component_id` is the minimum id in the connected component, and `is_first`
    flags that document. Null ids sort last, and `text_hash` breaks ties between equal ids. Null
    and blank texts have fingerprint 0 and are matched like any other text. Duplicate input rows
    produce duplicate output rows. Extra columns are ignored.
    """
    fingerprints = materialize(compute_fingerprints(documents, shingle_words))
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("least"))
    )
    edges = materialize(find_near_fingerprint_pairs(nodes, max_distance))
    components = propagate_component_min(
        nodes.withColumnRenamed("fingerprint", "node"), edges
    )
    # Use a sort-merge join for per-document tables so that none is collected in a single process.
    components = components.withColumnRenamed("node", "fingerprint").hint("merge")
    labelled = lookup_join(fingerprints, components, "fingerprint")
    return labelled.select(
        *fingerprints.columns,
        F.col("least.doc_id").alias("component_id"),
        (sort_key == F.col("least")).alias("is_first"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep only the first row of each `simhash_groups` component, preserving all columns."""
    join_keys = ["doc_id", "text_hash"]
    representatives = simhash_groups(documents, shingle_words, max_distance).where(
        "is_first"
    )
    rows = documents.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("text_hash"),
        F.struct("*").alias("row"),
    )
    # Only representatives that appear more than once in the input need a tie-break.
    key_counts = materialize(representatives.groupBy(*join_keys).count())
    deduped = null_safe_lookup_join(
        rows, key_counts.where("count = 1"), join_keys, "left_semi"
    )
    duplicate_keys = key_counts.where("count > 1")
    if not duplicate_keys.isEmpty():
        ties = null_safe_lookup_join(rows, duplicate_keys, join_keys, "left_semi")
        deduped = deduped.unionByName(
            top_k(ties, join_keys, [F.to_json("row")], 1).drop("rank")
        )
    return deduped.select("row.*")


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute the SimHash `fingerprint` of each full text, with its `doc_id` and `text_hash`.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles,
    after ASCII lower-casing. A text with fewer than `shingle_words` words forms a single shingle.
    """

    def fingerprint_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        fingerprints = _majority_bits(
            Words(pc.ascii_lower(chunk["text"])), shingle_words
        )
        return chunk.drop_columns("text").append_column(
            "fingerprint", pa.array(fingerprints)
        )

    rows = documents.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"
    )
    return map_text_chunks(
        rows, fingerprint_chunk, "doc_id long, text_hash long, fingerprint long"
    )


def _majority_bits(words: Words, shingle_words: int) -> np.ndarray:
    n_shingles = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    doc_idx = np.repeat(np.arange(len(n_shingles)), n_shingles)
    starts = words.bounds[doc_idx] + positions_within_groups(n_shingles)
    shingles = words.phrases(
        starts, np.minimum(starts + shingle_words, words.bounds[doc_idx + 1])
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8"
    )

    # Per-byte histograms take 8 passes, whereas counting individual bits would take 64.
    byte_to_bits = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(float)
    offsets = doc_idx * 256
    bit_counts = [
        np.bincount(offsets + byte, minlength=256 * len(n_shingles)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    is_set = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel()


def find_near_fingerprint_pairs(
    fingerprints: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return every pair (`a`, `b`) of `fingerprints` within `max_distance`, at least once.

    The input must be distinct. Oversized buckets are split repeatedly, without losing any matches,
    until they are small enough to self-join.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")
    is_oversized = (
        f"size > {LARGEST_JOINED_BUCKET} AND bit_count(varying) > {max_distance}"
    )
    members = _bucket_members(fingerprints, max_distance // 2 + 1)
    small_buckets = []
    while True:
        with_stats = materialize(_with_bucket_stats(materialize(members)))
        small_buckets.append(with_stats.where(f"NOT ({is_oversized})"))
        if with_stats.where(is_oversized).isEmpty():
            break
        members = _split_buckets(with_stats.where(is_oversized), max_distance + 1)

    members = reduce(DataFrame.unionByName, small_buckets)
    left = members.selectExpr("bucket", "side AS side_a", "fingerprint AS a")
    right = members.selectExpr("bucket", "side AS side_b", "fingerprint AS b")
    is_match = f"side_a < side_b AND bit_count(a ^ b) <= {max_distance}"
    return left.join(right.hint("merge"), "bucket").where(is_match).select("a", "b")


def _bucket_members(fingerprints: DataFrame, n_segments: int) -> DataFrame:
    """Assign each distinct fingerprint to one `bucket` per segment and per shared variant.

    Only members with different `side` values need to be compared. In a variant bucket, members
    with an identical segment are already compared in that segment's own bucket.
    """
    bit_ranges = pairwise(
        BITS * segment // n_segments for segment in range(n_segments + 1)
    )
    segments = [
        F.struct(
            F.lit(low).alias("low"),
            F.lit(high - low).alias("width"),
            F.shiftrightunsigned(
                F.shiftleft("fingerprint", BITS - high), BITS - high + low
            ).alias("value"),
        )
        for low, high in bit_ranges
    ]
    exploded = fingerprints.select("fingerprint", F.inline(F.array(*segments)))
    variants = (
        exploded.select("low", "width", "value")
        .distinct()
        .selectExpr("low", "value", "explode(sequence(0, width - 1)) AS bit")
        .selectExpr(
            "low",
            "bit",
            "value & ~shiftleft(1L, bit) AS rest",
            "bit_get(value, bit) AS deleted",
        )
    )
    # Force sort-merge joins: Spark underestimates the size of exploded rows and would broadcast.
    shared = (
        variants.where("deleted = 0")
        .join(
            variants.where("deleted = 1").hint("merge"),
            ["rest", "low", "bit"],
            "left_semi",
        )
        .selectExpr(
            "low",
            "explode(array(rest, rest | shiftleft(1L, bit))) AS value",
            "xxhash64(low, rest, bit) AS bucket",
        )
    )
    by_variant = lookup_join(
        exploded, shared.hint("merge"), ["value", "low"]
    ).selectExpr("bucket", "value AS side", "fingerprint")
    return by_variant.union(
        exploded.selectExpr("xxhash64(low, value)", "fingerprint", "fingerprint")
    )


def _with_bucket_stats(members: DataFrame) -> DataFrame:
    """Add each bucket's `size` and `varying` bit mask, dropping buckets with no candidate pairs."""
    bucket_stats = members.groupBy("bucket").agg(
        F.count("*").alias("size"),
        F.expr("bit_or(fingerprint) ^ bit_and(fingerprint)").alias("varying"),
        F.expr("min(side) < max(side)").alias("has_pairs"),
    )
    candidate_buckets = bucket_stats.where("has_pairs").drop("has_pairs")
    return lookup_join(members, candidate_buckets.hint("merge"), "bucket")


def _split_buckets(members: DataFrame, n_blocks: int) -> DataFrame:
    """Split buckets by assigning their varying bits round-robin to `n_blocks` blocks.

    `n_blocks` must exceed the maximum distance so that near duplicates match on at least one block.
    """
    is_in_block = f"""bit_get(varying, bit) = 1
        AND bit_count(shiftrightunsigned(varying, bit)) % {n_blocks} = block"""
    mask = f"""aggregate(sequence(0, {BITS - 1}), 0L,
        (mask, bit) -> IF({is_in_block}, mask | shiftleft(1L, bit), mask))"""
    return members.selectExpr(
        "*", f"explode(sequence(0, {n_blocks - 1})) AS block"
    ).selectExpr(
        f"xxhash64(bucket, block, fingerprint & {mask}) AS bucket",
        "side",
        "fingerprint",
    )
