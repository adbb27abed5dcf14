"""Sparse matrix products that avoid shuffling the intermediate pairs.

Correlations, nearest neighbours and recommendations all need the same aggregate of two
(`owner`, `member`, `rating`) tables: for each owner `a` on the left and `b` on the right, sums over
their shared members. These pairs far outnumber the input rows, and nearly all are then discarded.

The left rows, or *probes* (`visits`), are therefore partitioned by owner into tiles. Each tile
receives one copy, in bounded pages, of the posting lists it probes: the right rows, or *entries*,
of each member. The task aggregates its owners' pairs and returns only the selected ones. An owner
with too many probe-entry *matches* (`meetings`) for one task is *heavy*, and uses a regular partial
aggregation across many tasks. A probe can also be a *lookup* (`asks`), which only finds the paired
owners that have a given member; this is how requests find their neighbours.

With random partitioning, nearly every probe would need its own copy of a page. Owners are therefore
co-located by a locality key (`home`), the longest posting list that they probe. Pages are shuffled
in packed form, and a large product processes its tiles in *passes*, with one on disk at a time.
When a table is multiplied by itself, a tile also derives its probes from those pages.

Pairing all raters of a very popular item would be quadratic, and most of those pairs share nothing
else. An owner's most frequent member, if it is a hot key, is therefore its *anchor*. Two owners
with the same anchor are not joined on it. If they match on any other member, the anchor ratings,
which are stored on every entry, are added to their sums. The sums are thus exact, and only pairs
that share nothing but their common anchor are omitted.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, StructType

from tastelink.functions.pages import paginate_batches, pack_pages, unfold_pages
from tastelink.functions.similarity import moment_sums, moment_terms
from tastelink.functions.tiles import PairSelector, PairSums, Tile
from tastelink.operators.placement import assign_partitions
from tastelink.operators.skew import (
    MAX_TASKS,
    cluster_by_key,
    lookup_join,
    filter_by_keys,
    tiled_join,
)
from tastelink.scratch import drop_materialized, materialize_with_cleanup, materialize

HOT_MEMBER = 1024
# Multiples of 0.5 up to this magnitude sum exactly, so they need no centring.
LARGEST_PLAIN_RATING = 10
ENTRIES_PER_PAGE = 4096
# A hot member's entries are salted across tasks in buckets of about this size.
ENTRIES_PER_PART = 100_000
HEAVY_OWNER = 1_000_000
MEETINGS_PER_TILE = 4_000_000
MANY_TILES = 1024
# Approximate replication factor of an entry per pass, unless the pass would have too few matches.
COPIES_PER_PASS = 16
FEWEST_MEETINGS_PER_PASS = 64_000_000
# The cost of a joined row in matches, and the match count above which a join is worth considering.
MEETINGS_PER_ROW = 10
FEW_MEETINGS = 10_000
# Up to this many matches per entry, heavy owners' matches are shuffled before aggregation.
SPARSE_MEETINGS = 2
# Up to this many heavy owners have their probes attached to the pages, to avoid shuffling entries.
MOST_GUESTS = 16

CELL_COLUMNS = ("owner", "member", "rating", "origin", "anchor", "anchor_rating")
SUMS_SCHEMA = (
    "a long, b long, n_shared long, origin_gap double,"
    " sum_a double, sum_b double, sum_aa double, sum_bb double, sum_ab double"
)
# A member's anchored entries have a separate key, so that probes that skip them do not fetch them.
# A collision with another member's key is harmless: the tile just receives extra pages.
_LIST_OF_ENTRY = "if(member <=> anchor, xxhash64(member), member) AS list"
_PAGE_KEYS = {
    "member": "member",
    "anchored": "member <=> anchor",
    "anchor": "coalesce(anchor, 0)",
}
# This sort order lets posting lists be counted and paginated in place, and compress well in a join.
_PAGE_ORDER = (*_PAGE_KEYS.values(), "owner")
_PAGE_LISTS = ("owner", "rating", "origin", "anchor_rating")
_BOTH_LISTS_IF = (
    "explode(if({}, array(member, xxhash64(member)), array(member))) AS list"
)
_LISTS_OF_VISIT = _BOTH_LISTS_IF.format("meets_anchored")
_LISTS_MET_OR_ASKED = _BOTH_LISTS_IF.format("meets_anchored OR asks")


def with_anchors(sets: DataFrame, origin: Column | None = None) -> DataFrame:
    """Materialize the ratings with their owner's `anchor` and `anchor_rating`, null if it has none.

    `origin` is an optional per-owner aggregate that is subtracted from the ratings in all sums.
    Rows are stored in page order, and include their member's `n_entries` unless it is a hot key.
    """
    is_half_step = (
        f"abs(rating) <= {LARGEST_PLAIN_RATING} AND 2 * rating = rint(2 * rating)"
    )
    is_plain = "true" if origin is None else is_half_step
    member_stats = sets.groupBy("member").agg(
        F.count("*").alias("count"), F.expr(f"bool_and({is_plain}) AS is_plain")
    )
    hot_or_inexact = materialize(
        member_stats.where(f"count > {HOT_MEMBER} OR NOT is_plain")
    )
    if hot_or_inexact.isEmpty():
        return _materialize_with_entry_counts(with_null_anchors(sets))
    if hot_or_inexact.where("NOT is_plain").isEmpty():
        origin = F.lit(0.0)
    hot_counts = hot_or_inexact.where(f"count > {HOT_MEMBER}").drop("is_plain")
    with_counts = lookup_join(sets, hot_counts, "member", "left")
    top_member = F.expr(
        "max(struct(count, member, rating)) FILTER (WHERE count > 0) AS top"
    )
    owner_anchors = (
        with_counts.groupBy("owner")
        .agg(origin.alias("origin"), top_member)
        .selectExpr(
            "owner", "origin", "top.member AS anchor", "top.rating AS anchor_rating"
        )
    )
    anchored = lookup_join(with_counts, owner_anchors, "owner")
    return _materialize_with_entry_counts(
        anchored.withColumnRenamed("count", "hot_frequency")
    )


def _materialize_with_entry_counts(ratings: DataFrame) -> DataFrame:
    salt = F.expr(f"pmod(xxhash64(owner), hot_frequency DIV {ENTRIES_PER_PART} + 1)")
    window = Window.partitionBy("member", salt).orderBy(*map(F.expr, _PAGE_ORDER))
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_entries = F.when(F.isnull("hot_frequency"), F.count("*").over(full_window))
    return materialize(ratings.withColumn("n_entries", n_entries), compact=True)


def with_null_anchors(sets: DataFrame) -> DataFrame:
    """Return the ratings in `with_anchors` format with null anchors, so no pair is omitted."""
    null_cols = {"hot_frequency": "long", "anchor": "long", "anchor_rating": "double"}
    sets = sets if "origin" in sets.columns else sets.withColumn("origin", F.lit(0.0))
    return sets.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in null_cols.items()}
    )


@dataclass(frozen=True)
class SparseProduct:
    """Execution plan for a sparse product of probes and entries. Created by `multiply`.

    Attributes:
        visits: Probes of the owners that fit in a tile, with their assigned `tile`.
        heavy_visits: Probes of the heavy owners, if any.
        heavy_is_sparse: Whether heavy probes match each entry only a few times. A task then sees
            most pairs just once, so partial aggregates would be larger than the matched rows.
        direct_visits: Probes of the owners, if any, whose lookups have so few candidates that
            comparing them directly is cheaper, such as the raters of two very popular items.
        entries: Right-side rows with their `list` key, stored in page order.
        carried: Extra entry columns, constant per owner, that `answers` passes through.
        riders: The `carried` columns that hold ratings of members outside both tables. These
            ratings are also included in the sums.
        tiles: The subset of the `n_tiles` tiles that `pairs` and `answers` process.
        pages: The entries in packed pages.
        is_square: Whether this is a self-join, where the probes other than lookups are the entries.
        addressed: The pages with their destination `tiles`, if materialized for reuse.
        has_guests: Whether those pages also hold their heavy probes, in the `guests` column.
    """

    visits: DataFrame
    heavy_visits: DataFrame | None
    heavy_is_sparse: bool
    direct_visits: DataFrame | None
    entries: DataFrame
    carried: list[str]
    riders: Sequence[str]
    n_tiles: int
    tiles_per_pass: int
    tiles: range
    pages: DataFrame
    is_square: bool
    addressed: DataFrame | None = None
    has_guests: bool = False

    def in_passes(self, func: Callable[[SparseProduct], DataFrame]) -> DataFrame:
        """Evaluate `func(self)` in passes over the tiles and union the results.

        `func` must process each owner `a` independently and return few enough rows to materialize.
        """
        if len(self.tiles) <= self.tiles_per_pass:
            return func(self)
        routed_pages = self.addressed
        if routed_pages is None and self.tiles_per_pass <= MANY_TILES:
            routed_pages = materialize(self._pages())
        heavy_probes, results = self.heavy_visits, []
        for start in range(0, len(self.tiles), self.tiles_per_pass):
            tiles = self.tiles[start : start + self.tiles_per_pass]
            batch = replace(
                self, tiles=tiles, addressed=routed_pages, heavy_visits=heavy_probes
            )
            results.append(
                materialize_with_cleanup(self.pages.sparkSession, partial(func, batch))
            )
            heavy_probes = None
        if routed_pages is not self.addressed:
            drop_materialized(routed_pages)
        return reduce(DataFrame.union, results)

    def pairs(self, selector: PairSelector, min_shared: int = 1) -> DataFrame:
        """Return `a`, `b`, `n_shared` and the moment sums of selected pairs and all heavy pairs.

        Only pairs that share at least `min_shared` members are passed to `selector`.
        """
        schema = StructType.fromDDL(SUMS_SCHEMA)
        pairs = self._per_tile(lambda tile: tile.pairs(selector, min_shared), schema)
        return (
            pairs
            if self.heavy_visits is None
            else pairs.unionByName(self.heavy_pairs())
        )

    def answers(
        self, selector: PairSelector, count_selector: PairSelector | None = None
    ) -> DataFrame:
        """For each `member` that a tiled owner `a` looks up, return the selected `b` that have it.

        Rows have the pair's sums, `b`'s `rating` of the member and its `carried` columns. Only
        pairs that share at least two members are considered. If `count_selector` is given,
        `n_counted` is the number of the lookup's pairs that it selects.
        """
        schema = StructType.fromDDL(f"{SUMS_SCHEMA}, member long, rating double")
        for name in self.carried:
            schema.add(self.entries.schema[name])
        if count_selector:
            schema.add("n_counted", "long")
        return self._per_tile(
            lambda tile: tile.answers(selector, count_selector), schema
        )

    def heavy_pairs(self) -> DataFrame:
        """Compute the moment sums of all pairs whose `a` is a heavy owner."""

        def center_ratings(name: str) -> list[Column]:
            return [F.col(f"{name}_{side}") - F.col(f"origin_{side}") for side in "ab"]

        extra_ratings = {
            "anchor_rating": "same_anchor",
            **dict.fromkeys(self.riders, "true"),
        }
        owner_cols = [
            f"{name}_{side}" for name in ("origin", *extra_ratings) for side in "ab"
        ]
        keys = "a", "b", "same_anchor", *owner_cols
        joined = (
            self._heavy_meetings()
            # Use XOR because an equality would become a join key and undo the tiling.
            .where("member_a ^ member_b = 0")
            .withColumn("same_anchor", F.expr("anchor_a = anchor_b"))
            .select(*keys, "rating_a", "rating_b")
        )
        if self.heavy_is_sparse:
            # Cluster by a copy of the key, as in `lookup_join`, so a skewed pair is still split.
            joined = cluster_by_key(
                joined.selectExpr("* EXCEPT (b)", "b ^ 0 AS _partner"), "_partner"
            )
            joined = joined.withColumn("b", F.expr("_partner ^ 0"))
        sums = joined.groupBy(*keys).agg(*moment_sums(*center_ratings("rating")))
        for name, same_member in extra_ratings.items():
            shared = F.expr(
                f"{same_member} AND {name}_a IS NOT NULL AND {name}_b IS NOT NULL"
            )
            terms = moment_terms(*center_ratings(name)) | {"n_shared": F.lit(1)}
            sums = sums.withColumns(
                {
                    key: F.col(key) + F.when(shared, term).otherwise(0)
                    for key, term in terms.items()
                }
            )
        origin_gap = F.expr("origin_a - origin_b")
        return sums.withColumn("origin_gap", origin_gap).drop(
            "same_anchor", *owner_cols
        )

    def heavy_holders(self) -> DataFrame:
        """Return a superset of the entries for the members that heavy owners look up."""
        if self.has_guests:
            return self._unfolded(
                self.addressed.where("is_asked").select(*self.pages.columns)
            )
        lookups = extract_lookups(self.heavy_visits).hint("merge")
        return filter_by_keys(self.entries, "member", lookups)

    def _heavy_meetings(self) -> DataFrame:
        """Join each heavy probe (side `a`) to the entries (side `b`) of the lists it probes."""
        if self.has_guests:
            pages = self.addressed.select(
                *self.pages.columns, F.explode("guests").alias("guest")
            )
            return self._unfolded(pages).selectExpr("guest.*", *self._side("b"))
        probes = self.heavy_visits.where("NOT asks").selectExpr(
            *self._side("a"), _LISTS_OF_VISIT
        )
        return tiled_join(
            probes, self.entries.selectExpr(*self._side("b"), "list"), "list"
        )

    def _side(self, name: str) -> list[str]:
        columns = *CELL_COLUMNS[1:], *self.riders
        return [
            f"owner AS {name}",
            *(f"{column} AS {column}_{name}" for column in columns),
        ]

    def _unfolded(self, pages: DataFrame) -> DataFrame:
        """Unpack pages into one row per entry, keeping the page-level columns."""
        list_cols = [*_PAGE_LISTS, *self.carried]
        fields = [
            (self.entries if n in list_cols else pages).schema[n] for n in pages.columns
        ]
        entries = pages.mapInArrow(
            partial(unfold_pages, listed=list_cols), StructType(fields)
        )
        nullable_cols = "anchor_rating", *self.riders
        return entries.withColumns(
            {name: F.expr(f"nanvl({name}, NULL)") for name in nullable_cols}
        )

    def _pages(self) -> DataFrame:
        """Return the probed pages, each with the `tiles` that need a copy."""
        reads = self._in_range(self.visits).selectExpr("tile", _LISTS_OF_VISIT)
        agg_exprs = ["collect_set(tile) AS tiles"]
        if self.has_guests:
            probe_expr = (
                f"if(asks, NULL, struct({', '.join(self._side('a'))})) AS guest"
            )
            heavy_probes = self.heavy_visits.selectExpr(
                probe_expr, "asks", _LISTS_MET_OR_ASKED
            )
            reads = reads.unionByName(heavy_probes, allowMissingColumns=True)
            agg_exprs += ["collect_list(guest) AS guests", "bool_or(asks) AS is_asked"]
        destinations = reads.groupBy("list").agg(*map(F.expr, agg_exprs))
        # Force a sort-merge join: both sides are far smaller on disk, so Spark would broadcast one.
        routed_pages = lookup_join(self.pages, destinations.hint("merge"), "list")
        # Replicated pages compress much better when pages of equal length are adjacent.
        return routed_pages.sortWithinPartitions("_size", F.length("owner"), "member")

    def _in_range(self, rows: DataFrame) -> DataFrame:
        return rows.where(F.col("tile").between(self.tiles.start, self.tiles.stop - 1))

    def _per_tile(
        self, func: Callable[[Tile], Iterator[PairSums]], schema: StructType
    ) -> DataFrame:
        probes = self._in_range(self.visits)
        if len(self.tiles) > MANY_TILES:
            # With this many tiles, replicating a hot posting list is too much work for one task.
            reads = probes.selectExpr("tile", _LISTS_OF_VISIT).distinct()
            pages = tiled_join(materialize(reads), self.pages, "list")
        else:
            routed_pages = (self.addressed or self._pages()).drop("guests", "is_asked")
            pages = self._in_range(routed_pages.withColumn("tile", F.explode("tiles")))
        if self.is_square:
            is_derivable = F.expr("NOT asks AND NOT member <=> anchor")
            owners = probes.where(is_derivable).select("tile", "owner").distinct()
            probes = probes.where(~is_derivable).unionByName(
                owners, allowMissingColumns=True
            )
        passthrough_cols = self.carried
        columns = schema.names

        def aggregate_tile(tile_probes: pa.Table, tile_pages: pa.Table) -> pa.Table:
            chunks = func(Tile(tile_probes, tile_pages, passthrough_cols))
            return pa.concat_tables(
                pa.table({n: chunk[n] for n in columns}) for chunk in chunks
            )

        left, right = (
            df.repartitionById(min(len(self.tiles), MAX_TASKS), "tile").groupBy("tile")
            for df in (probes.fillna(0, ["anchor"]), pages.drop("list", "tiles"))
        )
        return left.cogroup(right).applyInArrow(aggregate_tile, schema)


def multiply(
    left: DataFrame,
    right: DataFrame,
    lookups: DataFrame | None = None,
    riders: Sequence[str] = (),
) -> SparseProduct:
    """Plan the product of two tables in `with_anchors` format, routing each owner by cost.

    `lookups` are (`owner`, `member`) rows for `SparseProduct.answers`; if given, only their owners
    are multiplied. `riders` names extra rating columns of both tables; see `SparseProduct.riders`.
    Rows of `left` may include `n_entries`, an upper bound on the member's entries, to save a join.
    """
    stat_cols = "hot_frequency", "n_entries"
    carried = [
        name for name in right.columns if name not in (*CELL_COLUMNS, *stat_cols)
    ]
    clustered = right
    if "n_entries" not in right.columns:
        sort_keys = map(F.expr, _PAGE_ORDER)
        clustered = materialize(
            cluster_by_key(right, "member").sortWithinPartitions(*sort_keys)
        )
    entries = clustered.drop(*stat_cols).selectExpr("*", _LIST_OF_ENTRY)
    counts = (
        "count_if(list = member) AS n_unanchored",
        "count_if(list <> member) AS n_anchored",
    )
    lengths = entries.groupBy("member").agg(*map(F.expr, counts))

    probes = _build_probes(left, lookups, riders)
    probes_by_member = (
        _build_probes(clustered, lookups, riders) if left is right else probes
    )
    routes = materialize(_routes(probes_by_member, lengths, lookups is not None))
    route_stats = routes.groupBy("route").agg(F.sum("meetings"), F.count("*")).collect()
    n_matches, n_owners = (
        {row.route: row[index] for row in route_stats} for index in (1, 2)
    )
    n_tiled = n_matches.get("tile", 0)
    n_entries = clustered.count()
    cores = left.sparkSession.sparkContext.defaultParallelism
    n_waves = max(math.ceil(n_tiled / MEETINGS_PER_TILE / cores), 1)
    n_tiles = cores * n_waves
    n_passes = _n_passes(n_tiled, n_entries)
    assignments = _places(routes, n_tiled, n_tiles).hint("merge")
    routed = materialize(
        lookup_join(probes.drop("n_entries"), assignments, "owner"), compact=True
    )
    drop_materialized(routes)
    by_route = {
        route: routed.where(F.col("route") == route).drop("route")
        for route in ("tile", *n_matches)
    }
    product = SparseProduct(
        visits=by_route["tile"],
        heavy_visits=by_route.get("heavy"),
        heavy_is_sparse=n_matches.get("heavy", 0) <= SPARSE_MEETINGS * n_entries,
        direct_visits=by_route.get("direct"),
        entries=entries,
        carried=carried,
        riders=riders,
        n_tiles=n_tiles,
        tiles_per_pass=cores * math.ceil(n_waves / n_passes),
        tiles=range(n_tiles),
        pages=_paginate_entries(entries, carried),
        is_square=left is right,
    )
    if (
        0 < n_owners.get("heavy", 0) <= MOST_GUESTS
        and product.tiles_per_pass <= MANY_TILES
    ):
        product = replace(product, has_guests=True)
        return replace(product, addressed=materialize(product._pages()))
    return product


def _build_probes(
    ratings: DataFrame, lookups: DataFrame | None, riders: Sequence[str]
) -> DataFrame:
    joins_anchored = "hot_frequency IS NOT NULL AND member <> anchor AS meets_anchored"
    n_entries = (
        "n_entries" if "n_entries" in ratings.columns else "bigint(NULL) AS n_entries"
    )
    probes = ratings.selectExpr(
        *CELL_COLUMNS, *riders, joins_anchored, "false AS asks", n_entries
    )
    if lookups is None:
        return probes
    lookup_probes = lookups.selectExpr(
        "owner", "member", "false AS meets_anchored", "true AS asks"
    )
    return probes.unionByName(lookup_probes, allowMissingColumns=True)


def _paginate_entries(entries: DataFrame, carried: list[str]) -> DataFrame:
    """Split each posting list into `pack_pages` rows of at most `ENTRIES_PER_PAGE` entries."""
    keys = ["list", *_PAGE_KEYS]
    page_size = ENTRIES_PER_PAGE
    list_cols = [*_PAGE_LISTS, *carried]
    key_exprs = (f"{value} AS {name}" for name, value in _PAGE_KEYS.items())
    keyed_entries = entries.selectExpr("list", *key_exprs, *list_cols)
    schema = StructType([keyed_entries.schema[name] for name in keys])
    for name in list_cols:
        dtype = keyed_entries.schema[name].dataType
        is_packed = name == "owner" or dtype == DoubleType()
        schema.add(name, BinaryType() if is_packed else ArrayType(dtype))
    return keyed_entries.mapInArrow(
        lambda batches: pack_pages(paginate_batches(batches, keys, page_size)),
        schema.add("_size", "integer"),
    )


def _n_passes(n_matches: int, n_entries: int) -> int:
    matches_per_pass = max(COPIES_PER_PASS * n_entries, FEWEST_MEETINGS_PER_PASS)
    return max(math.ceil(n_matches / matches_per_pass), 1)


def _routes(visits: DataFrame, lengths: DataFrame, only_askers: bool) -> DataFrame:
    """Compute each owner's locality key, match count and cheapest route: tile, heavy or direct."""
    sized = visits.where("n_entries IS NOT NULL").withColumn(
        "n_unanchored", F.col("n_entries")
    )
    probed_lists = (
        lookup_join(
            visits.where("n_entries IS NULL"), lengths.hint("merge"), "member", "left"
        )
        .unionByName(sized, allowMissingColumns=True)
        .selectExpr("*", _LISTS_MET_OR_ASKED)
        .withColumn("meets", F.expr("meets_anchored OR list = member"))
        .withColumn(
            "length", F.expr("zeroifnull(if(list = member, n_unanchored, n_anchored))")
        )
    )
    # The hash breaks ties between lists of equal length consistently across owners.
    locality_key = "shiftleft(length, 32) + hash(list)"
    costs = (
        probed_lists.groupBy("owner")
        .agg(
            F.expr("sum(if(meets, length + 1, 0)) AS meetings"),
            F.expr("sum(if(asks, 0, length + 1)) AS rows_if_heavy"),
            F.expr("sum(if(asks, double(length), NULL)) AS holders"),
            F.expr("count_if(NOT asks) AS n_rated"),
            F.expr(f"max(if(meets, {locality_key}, 0)) AS home"),
        )
        .where("holders IS NOT NULL" if only_askers else "true")
        .selectExpr("*", "holders * (n_rated + 1) AS rows_if_direct")
    )

    def is_cheaper_than_tile(rows: str) -> Column:
        return F.expr(
            f"meetings > {FEW_MEETINGS} AND meetings > {rows} * {MEETINGS_PER_ROW}"
        )

    route = (
        F.when(is_cheaper_than_tile("rows_if_direct"), "direct")
        .when(
            is_cheaper_than_tile("rows_if_heavy") | (F.col("meetings") > HEAVY_OWNER),
            "heavy",
        )
        .otherwise("tile")
    )
    return costs.select("owner", "home", "meetings", route.alias("route"))


def _places(routes: DataFrame, n_matches: int, n_tiles: int) -> DataFrame:
    """Return each owner's `route` and `tile`, allocating tiles to locality keys by match count."""
    owners = routes.withColumn("work", F.expr("if(route = 'tile', meetings, 0)"))
    return assign_partitions(owners, n_matches, n_tiles).selectExpr(
        "owner", "route", "place AS tile"
    )


def extract_lookups(visits: DataFrame) -> DataFrame:
    """Return the (`owner`, `member`) rows of the probes that are lookups."""
    return visits.where("asks").select("owner", "member")
