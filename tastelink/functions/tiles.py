"""Task-local NumPy kernel for a sparse matrix product: aggregate one tile's co-occurrences."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from tastelink.functions.pages import unpack
from tastelink.functions.similarity import moment_terms

MEETINGS_PER_CHUNK = 100_000

# Equal-length columns with one row per pair: `a`, `b`, `n_shared`, the moment sums, `origin_gap`,
# and the `group` within which pairs are ranked. Rows are sorted by `group`, then `b`.
PairSums = dict[str, np.ndarray]
# Returns the indices of the rows to send back to Spark.
PairSelector = Callable[[PairSums], np.ndarray]


def everything(sums: PairSums) -> np.ndarray:
    """Select all rows."""
    return np.arange(len(sums["a"]))


def top_k_per_group(score: Callable[[PairSums], np.ndarray], k: int) -> PairSelector:
    """Select the top `k` scores per group, excluding NaN and breaking ties by the larger `b`."""

    def select_top_k(sums: PairSums) -> np.ndarray:
        with np.errstate(all="ignore"):
            scores = score(sums)
        rows = np.flatnonzero(~np.isnan(scores))
        groups = sums["group"][rows]
        rows = rows[np.lexsort((scores[rows], groups))]
        return rows[groups != np.append(groups[k:], np.full(min(k, len(groups)), -1))]

    return select_top_k


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(values, prepend=-1))


def _take(sums: PairSums, rows: np.ndarray) -> PairSums:
    return {name: column[rows] for name, column in sums.items()}


def _take_as_doubles(column: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return the given rows of a column, upcasting float32 to float64."""
    return column[rows].astype(float) if column.dtype == np.float32 else column[rows]


def _match_sorted_keys(
    lookup_keys: np.ndarray, sorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matching keys in `lookup_keys` and in `sorted_keys`."""
    positions = np.searchsorted(sorted_keys, lookup_keys)
    matched = np.flatnonzero(np.append(sorted_keys, -1)[positions] == lookup_keys)
    return matched, positions[matched]


class Tile:
    """All probe rows (`visits`) for a subset of owners, and the entry pages they join on `member`.

    A probe row with a null `member` expands to one row per unanchored entry of its owner.
    """

    def __init__(
        self, visits: pa.Table, pages: pa.Table, carried: Sequence[str]
    ) -> None:
        pages = pages.sort_by([("member", "ascending"), ("anchored", "ascending")])
        self.carried = carried
        self.riders = [name for name in carried if name in visits.column_names]
        self.entries = {
            name: unpack(pages, name)
            for name in ("owner", "rating", "origin", "anchor_rating", *carried)
        }
        page_sizes = pages["_size"].to_numpy()
        self.entries["anchor"] = pages["anchor"].to_numpy().repeat(page_sizes)

        # Dense codes allow each pair to be encoded as one integer key that preserves id order.
        self.partner, partner_ids = pd.factorize(self.entries["owner"], sort=True)
        self.n_partners = len(partner_ids)
        if visits["member"].null_count:
            visits = self._spelled_out(visits, pages, partner_ids)
        visits = visits.sort_by([("owner", "ascending"), ("member", "ascending")])
        self.visits = {name: visits[name].to_numpy() for name in visits.column_names}
        self.walker = pd.factorize(self.visits["owner"])[0]

        start_page, end_page = (
            np.searchsorted(pages["member"].to_numpy(), self.visits["member"], side)
            for side in ("left", "right")
        )
        page_offsets = np.append(0, page_sizes.cumsum())
        unanchored_offsets = np.append(
            0, (page_sizes * ~pages["anchored"].to_numpy()).cumsum()
        )
        self.start = page_offsets[start_page]
        self.length = np.where(
            self.visits["meets_anchored"],
            page_offsets[end_page] - page_offsets[start_page],
            unanchored_offsets[end_page] - unanchored_offsets[start_page],
        )

    def pairs(self, selector: PairSelector, min_shared: int) -> Iterator[PairSums]:
        """Yield selected pairs sharing at least `min_shared` members, grouped by probe owner."""
        for visits in self._chunks():
            sums = self._sums(visits, min_shared)
            yield _take(sums, selector(sums))

    def answers(
        self, selector: PairSelector, count_selector: PairSelector | None
    ) -> Iterator[PairSums]:
        """Yield selected pairs where `b` has a `rating` for a `member` requested by `a`.

        Rows are grouped by request. `n_counted` counts the request's pairs that pass `count_selector`.
        """
        for visits in self._chunks():
            is_request = self.visits["asks"][visits]
            sums = self._sums(visits[~is_request], min_shared=2)
            requests = visits[is_request]
            matches = self._listed_holders(sums, requests), self._anchored_holders(
                sums, requests
            )
            request, pair, rating = map(np.concatenate, zip(*matches, strict=True))
            order = np.argsort(request * len(sums["key"]) + pair)
            rows = _take(sums, pair[order]) | {
                "group": request[order],
                "rating": rating[order],
            }
            rows["member"] = self.visits["member"][rows["group"]]
            rows |= {
                name: _take_as_doubles(self.entries[name], rows["entry"])
                for name in self.carried
            }
            if count_selector:
                counts = np.bincount(
                    rows["group"][count_selector(rows)], minlength=len(self.walker)
                )
                rows["n_counted"] = counts[rows["group"]]
            yield _take(rows, selector(rows))

    def _spelled_out(
        self, visits: pa.Table, pages: pa.Table, partner_ids: np.ndarray
    ) -> pa.Table:
        has_member = visits["member"].is_valid()
        owners = visits["owner"].to_numpy()[~has_member.to_numpy()]
        entry = np.flatnonzero(np.isin(partner_ids, owners)[self.partner])
        page = np.searchsorted(pages["_size"].to_numpy().cumsum(), entry, "right")
        is_unanchored = ~pages["anchored"].to_numpy()[page]
        entry, page = entry[is_unanchored], page[is_unanchored]
        columns = "owner", "rating", "origin", "anchor", "anchor_rating", *self.riders
        expanded = {
            name: _take_as_doubles(self.entries[name], entry) for name in columns
        } | {
            "member": pages["member"].to_numpy()[page],
            "meets_anchored": np.ones(len(entry), bool),
            "asks": np.zeros(len(entry), bool),
        }
        explicit = visits.filter(has_member).select(list(expanded))
        return pa.concat_tables([explicit, pa.table(expanded, explicit.schema)])

    def _chunks(self) -> list[np.ndarray]:
        """Split probe indices at owner boundaries into chunks sized to fit in the CPU cache."""
        owner_starts = _run_starts(self.walker)
        match_offsets = (self.length.cumsum() - self.length)[owner_starts]
        chunk_starts = owner_starts[_run_starts(match_offsets // MEETINGS_PER_CHUNK)]
        return np.split(np.arange(len(self.walker)), chunk_starts[1:])

    def _meetings(
        self, visits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Join probe rows to entries; return each match's probe index, entry index and pair key."""
        lengths = self.length[visits]
        probe = visits.repeat(lengths)
        offsets = self.start[visits] - (lengths.cumsum() - lengths)
        entry = np.arange(len(probe)) + offsets.repeat(lengths)
        return probe, entry, self.walker[probe] * self.n_partners + self.partner[entry]

    def _sums(self, visits: np.ndarray, min_shared: int) -> PairSums:
        probe, entry, pair_key = self._meetings(visits)
        order = np.argsort(pair_key)
        first_rows = _run_starts(pair_key[order])
        n_matches = np.diff(first_rows, append=len(pair_key))
        first_rows = order[first_rows]
        shared_masks = self._shared_travellers(probe[first_rows], entry[first_rows])
        n_shared = n_matches + sum(shared_masks.values())
        is_eligible = n_shared >= min_shared
        order = order[is_eligible.repeat(n_matches)]
        first_rows = first_rows[is_eligible]
        n_matches = n_matches[is_eligible]

        pair = np.arange(len(first_rows)).repeat(n_matches)
        match_terms = moment_terms(*self._centred("rating", probe[order], entry[order]))
        totals = {name: np.bincount(pair, terms) for name, terms in match_terms.items()}
        probe, entry = probe[first_rows], entry[first_rows]
        for name, is_shared in shared_masks.items():
            sides = (
                np.where(is_shared[is_eligible], side, 0)
                for side in self._centred(name, probe, entry)
            )
            terms = moment_terms(*sides)
            totals = {
                sum_name: totals[sum_name] + term for sum_name, term in terms.items()
            }
        totals["n_shared"] = n_shared[is_eligible]
        return {
            "a": self.visits["owner"][probe],
            "b": self.entries["owner"][entry],
            **totals,
            "origin_gap": self.visits["origin"][probe] - self.entries["origin"][entry],
            "group": self.walker[probe],
            "key": pair_key[first_rows],
            "entry": entry,
        }

    def _shared_travellers(
        self, probe: np.ndarray, entry: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return a mask of pairs rated on both sides, for the anchor and each `riders` column."""
        masks = {
            name: ~(
                np.isnan(self.visits[name][probe]) | np.isnan(self.entries[name][entry])
            )
            for name in ("anchor_rating", *self.riders)
        }
        masks["anchor_rating"] &= (
            self.visits["anchor"][probe] == self.entries["anchor"][entry]
        )
        return masks

    def _centred(
        self, name: str, probe: np.ndarray, entry: np.ndarray
    ) -> list[np.ndarray]:
        sides = (self.visits, probe), (self.entries, entry)
        return [
            _take_as_doubles(side[name], rows) - _take_as_doubles(side["origin"], rows)
            for side, rows in sides
        ]

    def _listed_holders(
        self, sums: PairSums, requests: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        request, entry, pair_key = self._meetings(requests)
        matched, pair = _match_sorted_keys(pair_key, sums["key"])
        return (
            request[matched],
            pair,
            _take_as_doubles(self.entries["rating"], entry[matched]),
        )

    def _anchored_holders(
        self, sums: PairSums, requests: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Find partners whose anchor is the requested member, using their `anchor_rating`."""
        ratings = _take_as_doubles(self.entries["anchor_rating"], sums["entry"])
        pairs = np.flatnonzero(~np.isnan(ratings))
        members, member_codes = np.unique(
            self.visits["member"][requests], return_inverse=True
        )
        matched, anchor_codes = _match_sorted_keys(
            self.entries["anchor"][sums["entry"][pairs]], members
        )
        pairs = pairs[matched]
        matched, request = _match_sorted_keys(
            sums["group"][pairs] * len(members) + anchor_codes,
            self.walker[requests] * len(members) + member_codes,
        )
        return requests[request], pairs[matched], ratings[pairs[matched]]
