"""Pairwise set intersections whose cost is proportional to the smaller set.

The rating matrix can be read along either axis as a collection of sets: the users of each item, or
the items of each user. Axis-independent code calls the set id `owner`, the set element `member`,
and the two owners of a pair `a` and `b`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tastelink.operators.skew import lookup_join, tiled_join
from tastelink.scratch import materialize

MEMBERS_PER_PAGE = 256


@dataclass(frozen=True)
class Axis:
    """Mapping from generic to public column names for one axis of the rating matrix."""

    owner: str
    member: str
    a: str
    b: str

    def sets(self, ratings: DataFrame, *extra_cols: str) -> DataFrame:
        """Select the ratings as (`owner`, `member`) rows."""
        return ratings.selectExpr(
            f"{self.owner} AS owner", f"{self.member} AS member", *extra_cols
        )

    def unnamed(self, pairs: DataFrame) -> DataFrame:
        """Rename the pair columns to the generic names `a` and `b`."""
        return pairs.withColumnsRenamed({self.a: "a", self.b: "b"})

    def named(self, rows: DataFrame) -> DataFrame:
        """Rename the generic columns to this axis's public names."""
        return rows.withColumnsRenamed(
            {"owner": self.owner, "member": self.member, "a": self.a, "b": self.b}
        )


ITEMS = Axis(owner="item_id", member="user_id", a="item_a", b="item_b")
USERS = Axis(owner="user_id", member="item_id", a="user_a", b="user_b")


def rename_for_side(rows: DataFrame, side: str, *shared_cols: str) -> DataFrame:
    """Rename `owner` to `side` and suffix all other columns with it, except `shared_cols`."""
    renames = {
        name: f"{name}_{side}" for name in rows.columns if name not in shared_cols
    }
    return rows.withColumnsRenamed(renames | {"owner": side})


def join_both_sides(
    pairs: DataFrame, per_owner: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a per-owner table to both sides of each pair, suffixing its columns `_a` and `_b`."""
    for side in "ab":
        pairs = lookup_join(pairs, rename_for_side(per_owner, side), side, how)
    return pairs


def set_sizes(sets: DataFrame) -> DataFrame:
    """Count each owner's members as `n`."""
    return sets.groupBy("owner").agg(F.count("*").alias("n"))


def swap_sides_where(pairs: DataFrame, condition: str) -> DataFrame:
    """Swap `a` with `b`, and each `x_a` with its `x_b`, where a SQL condition holds."""
    columns = pairs.columns
    swaps = {
        name: f"{name[:-1]}b" for name in columns if name == "a" or name.endswith("_a")
    }
    swaps |= {col_b: col_a for col_a, col_b in swaps.items()}
    return pairs.selectExpr(
        *(
            (
                f"if({condition}, {swaps[name]}, {name}) AS {name}"
                if name in swaps
                else name
            )
            for name in columns
        )
    )


def canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    """Order each pair so that `a` is the smaller id."""
    return swap_sides_where(pairs, "a > b")


def add_reversed_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair in both directions in a single pass. Self-pairs are emitted once."""
    exploded = pairs.selectExpr(
        "*", "explode(if(a = b, array(false), array(false, true))) AS turn"
    )
    return swap_sides_where(exploded, "turn").drop("turn")


def to_adjacency_list(pairs: DataFrame, axis: Axis) -> DataFrame:
    """Like `symmetrize`, but assumes the pairs are already deduplicated and avoids a shuffle."""
    edges = add_reversed_pairs(axis.unnamed(pairs))
    return edges.withColumnsRenamed({"a": axis.owner, "b": "neighbor_id"})


def symmetrize(pairs: DataFrame, axis: Axis = ITEMS) -> DataFrame:
    """Deduplicate unordered pairs and emit a row per endpoint, with the other as `neighbor_id`."""
    return to_adjacency_list(canonicalize_pairs(axis.unnamed(pairs)).distinct(), axis)


def count_shared_members(pairs: DataFrame, sized_sets: DataFrame) -> DataFrame:
    """Add `n_shared` to (`a`, `b`, `n_a`, `n_b`), smaller id first. Disjoint pairs may be absent.

    `sized_sets` includes each set's size `n`. Sets are hash-partitioned by member into a
    power-of-two number of bounded pages, so each page of the smaller set is intersected only with
    the pages of the larger one that can contain its members. Most sets fit in one page, so most
    pairs need one row.
    """
    pages = _pages(sized_sets).agg(F.collect_list("member").alias("members"))
    return canonicalize_pairs(
        _align_pages(pairs, pages)
        .groupBy("a", "b", "n_a", "n_b")
        .agg(F.expr("sum(size(array_intersect(members_a, members_b))) AS n_shared"))
    )


def shared_members(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Return one row per pair and shared member, with the smaller id as `a`.

    `pairs` includes the set sizes `n_a` and `n_b`. Sets are intersected page by page as in
    `count_shared_members`, so only shared members are exploded into rows. Extra columns of `sets`
    are returned with the suffixes `_a` and `_b`.
    """
    extra_cols = [name for name in sets.columns if name not in ("owner", "member")]
    sizes = pairs.selectExpr("stack(2, a, n_a, b, n_b) AS (owner, n)").distinct()
    array_exprs = "cells.member AS members", *(f"cells.{name}" for name in extra_cols)
    pages = (
        _pages(lookup_join(sets, sizes, "owner"))
        .agg(F.collect_list(F.struct("member", *extra_cols)).alias("cells"))
        .selectExpr("owner", "n", "page", *array_exprs)
    )
    shared = _align_pages(pairs, pages).withColumn(
        "member", F.explode(F.array_intersect("members_b", "members_a"))
    )
    value_exprs = (
        f"{name}_{side}[array_position(members_{side}, member) - 1] AS {name}_{side}"
        for side in "ab"
        for name in extra_cols
    )
    return canonicalize_pairs(shared.selectExpr(*pairs.columns, "member", *value_exprs))


def _n_pages(size: str) -> str:
    return f"shiftleft(1L, int(ceil(log2(greatest({size} / {MEMBERS_PER_PAGE}, 1)))))"


def _pages(sized_sets: DataFrame) -> GroupedData:
    page = F.expr(f"pmod(xxhash64(member), {_n_pages('n')}) AS page")
    return sized_sets.groupBy("owner", "n", page)


def _align_pages(pairs: DataFrame, pages: DataFrame) -> DataFrame:
    """Join each page of a pair's smaller set `a` to the pages of `b` that can hold its members."""
    # Force a sort-merge join: Spark underestimates exploded rows and could broadcast them.
    pages = pages.hint("merge")
    page_ids_b = f"array_distinct(transform(members_a, m -> pmod(xxhash64(m), {_n_pages('n_b')})))"
    probes = swap_sides_where(pairs, "n_a > n_b").selectExpr(
        "*", f"explode(sequence(0L, {_n_pages('n_a')} - 1)) AS page_a"
    )
    probes = lookup_join(
        probes, rename_for_side(pages, "a"), ["a", "n_a", "page_a"]
    ).selectExpr(
        "*",
        f"explode(if(n_b <= {MEMBERS_PER_PAGE}, array(0L), {page_ids_b})) AS page_b",
    )
    return lookup_join(probes, rename_for_side(pages, "b"), ["b", "n_b", "page_b"])


def find_common_neighbors(
    requests: DataFrame, user_adj: DataFrame, item_adj: DataFrame
) -> DataFrame:
    """For each request, return every `neighbor_id` adjacent to both its user and its item.

    Each request expands the shorter of its two adjacency lists and probes the other, so the list of
    a very active user or popular item is not expanded once per request. Extra columns are kept.
    """
    with_sizes = requests
    for key, adj in (("user_id", user_adj), ("item_id", item_adj)):
        with_sizes = lookup_join(
            with_sizes, adj.groupBy(key).agg(F.count("*").alias(f"n_{key}")), key
        )
    by_user = (F.col("n_user_id") <= F.col("n_item_id")).alias("by_user")
    routed = materialize(with_sizes.select(*requests.columns, by_user))

    via_user = tiled_join(routed.where("by_user"), user_adj, "user_id")
    via_item = tiled_join(routed.where("not by_user"), item_adj, "item_id")
    return (
        via_user.join(item_adj, ["item_id", "neighbor_id"])
        .unionByName(via_item.join(user_adj, ["user_id", "neighbor_id"]))
        .drop("by_user")
    )
