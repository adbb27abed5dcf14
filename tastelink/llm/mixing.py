"""Mix sources to target weights using pivotal dependent rounding.

All documents in a source have the same, usually fractional, expected number of copies. Independent
Bernoulli sampling would miss the target by about the square root of the corpus size. The pivotal
method (Deville and Tillé, 1998) instead pairs two fractions and randomly transfers mass between
them, preserving both expectations and their total in words, until one is 0 or 1. The other carries
over to the next pairing.

Pairings run in a reduction tree: each node rounds about `FAN_IN` documents from one source and
passes one residual to its parent, so a large source is never collected into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastelink.llm.frames import null_safe_lookup_join
from tastelink.llm.words import WORD
from tastelink.operators.skew import with_row_number
from tastelink.scratch import materialize

FAN_IN = 1024
UNIT = ["doc_id", "source", "size"]

Weights = DataFrame | Sequence[float]


def mixing_plan(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document needed to reach the source weights.

    Returns one row per document: `doc_id`, `source`, `size`, `source_size`, `target` and `copies`.

    Sizes are in words. The sources share `budget` times the corpus size; see `source_targets`.
    Each source's output is within half a document of its target. The result depends on the rows
    and the `seed`, not on partitioning or row order.

    A null text has size 0; null sources and ids are treated as ordinary values. A document with no
    words gets its source's sampling rate, rounded down. Rows with the same id, source and size are
    all counted, and are rounded together as one larger document. Extra columns are ignored, and
    empty input gives empty output.
    """
    units = _round_units(documents, weights, budget, max_copies, seed)
    return _repeat_rows(units, "n_rows").select(
        *UNIT, "source_size", "target", "copies"
    )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row by its number of `copies` in the `mixing_plan`, preserving all columns."""
    copies = _round_units(documents, weights, budget, max_copies, seed).select(
        *UNIT, "copies"
    )
    rows = documents.select("doc_id", "source", _size(), F.struct("*").alias("row"))
    return _repeat_rows(null_safe_lookup_join(rows, copies, UNIT), "copies").select(
        "row.*"
    )


def source_targets(
    sources: DataFrame, weights: Weights, budget: float, max_copies: int
) -> DataFrame:
    """Add a `target` word count to each (`source`, `source_size`) row.

    `weights` is either a DataFrame of `source` and `weight`, where missing sources get weight 0
    and duplicates are summed, or a sequence cycled over the sources in code point order, nulls
    last. Each target is capped at `max_copies` times the source's size, and the excess is
    redistributed by weight. If every source is capped, the remaining budget goes unused.
    """
    if budget < 0 or max_copies < 0:
        raise ValueError("budget and max_copies must not be negative")
    weighted = materialize(_with_weights(sources, weights))
    cap = (F.col("source_size") * max_copies).cast("double")
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight >= cap
        total_words, capped_words, uncapped_weight = weighted.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_words_per_weight = (
            (budget * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    target = F.least(F.col("weight") * words_per_weight, cap)
    return weighted.withColumn("target", target).drop("weight")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy("source").agg(F.sum("weight").alias("weight"))
        rows = null_safe_lookup_join(sources, source_weights, ["source"], "left")
        weight = F.col("weight")
    else:
        rows = with_row_number(sources, [], [F.asc_nulls_last("source")])
        weight = F.lit([float(w) for w in weights])[
            (F.col("position") - 1) % len(weights)
        ]
    return rows.select(*sources.columns, F.greatest(weight, F.lit(0.0)).alias("weight"))


def _size() -> Column:
    return (
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
        .cast("long")
        .alias("size")
    )


def _repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    return rows.select(
        "*", F.explode(F.array_repeat(F.lit(0), F.col(count_col).cast("int")))
    )


def _round_units(
    documents: DataFrame, weights: Weights, budget: float, max_copies: int, seed: int
) -> DataFrame:
    doc_sizes = documents.select("doc_id", "source", _size())
    units = materialize(
        doc_sizes.groupBy(*UNIT).agg(F.count("*").alias("n_rows"))
    ).withColumn("words", F.col("size") * F.col("n_rows"))
    sources = materialize(
        units.groupBy("source").agg(
            F.sum("words").alias("source_size"), F.count("*").alias("n_nodes")
        )
    )
    targets = source_targets(sources, weights, budget, max_copies)
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    level = null_safe_lookup_join(units, targets, ["source"]).withColumns(
        {
            "whole": F.floor(rate),
            "chance": F.when(F.col("words") > 0, rate - F.floor(rate)).otherwise(0.0),
        }
    )

    rounded = []
    while True:
        level = materialize(
            _pivot_level(level, F.xxhash64(*UNIT, F.lit([seed, len(rounded)])))
        )
        rounded.append(level.where("chance IN (0, 1)"))
        level = level.where("chance NOT IN (0, 1)")
        if level.isEmpty():
            copies = (F.col("whole") + F.col("chance")).cast("int")
            return reduce(DataFrame.unionByName, rounded).withColumn("copies", copies)


def _pivot_level(units: DataFrame, random_bits: Column) -> DataFrame:
    """Run one level of the reduction tree, leaving at most one fractional `chance` per node."""
    nodes = units.withColumn("n_nodes", F.ceil(F.col("n_nodes") / FAN_IN)).withColumns(
        {
            "node": F.pmod(F.xxhash64(random_bits), F.col("n_nodes")),
            "draw": F.shiftrightunsigned(random_bits, 11) / 2**53,
        }
    )
    return nodes.groupBy("source", "node").applyInArrow(_pivot_node, nodes.schema)


def _pivot_node(node: pa.Table) -> pa.Table:
    # Process long documents first so that the residual tends to be a short one.
    node = node.sort_by(
        [("words", "descending"), ("doc_id", "ascending"), ("size", "ascending")]
    )
    probs = pivotal_round(
        *(node[name].to_pylist() for name in ("chance", "words", "draw"))
    )
    if node["n_nodes"][0].as_py() == 1:
        probs = [float(prob >= 0.5) for prob in probs]
    return node.set_column(
        node.column_names.index("chance"), node.field("chance"), [probs]
    )


def pivotal_round(
    probs: Sequence[float], sizes: Sequence[int], draws: Sequence[float]
) -> list[float]:
    """Round all but at most one of the probabilities to 0 or 1, given a uniform draw for each.

    Preserves the expected value of each probability and their size-weighted sum.
    """
    masses = [prob * size for prob, size in zip(probs, sizes, strict=True)]
    pivot = None
    for current, draw in enumerate(draws):
        if not 0 < masses[current] < sizes[current]:
            continue
        if pivot is not None:
            total = masses[pivot] + masses[current]
            lower = max(0, total - sizes[current])
            upper = min(sizes[pivot], total)
            pivot_wins = draw * (upper - lower) < masses[pivot] - lower
            winner, loser = (pivot, current) if pivot_wins else (current, pivot)
            masses[winner] = min(sizes[winner], total)
            masses[loser] = total - masses[winner]
        pair = [current] if pivot is None else [pivot, current]
        pivot = next((i for i in pair if 0 < masses[i] < sizes[i]), None)
    return [
        mass / size if size else 0.0 for mass, size in zip(masses, sizes, strict=True)
    ]
