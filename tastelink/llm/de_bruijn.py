"""Task-level steps of `substring_dedup`, each operating on one shard or one hash bucket.

Documents are partitioned into shards and hashes into buckets. The two exchange messages of packed
records, one row per (sender, receiver) pair, because a row per word would be several times the
size of the text.
"""

from __future__ import annotations

import hashlib
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastelink.llm.batches import (
    interval_mask,
    is_duplicated,
    lengths_to_offsets,
    find_runs,
)
from tastelink.llm.words import Words, pair_hashes, sliding_reduce

MESSAGE_SCHEMA = "receiver int, sender int, records binary"
EDGE_SCHEMA = (
    "node long, edge long, shard int, doc_id long, place long, n long, role byte"
)
# A node hash, and a hash of the node's incoming and outgoing edges within a shard.
NODE_DTYPE = np.dtype([("node", "<u8"), ("way", "<u8")])
NO_EDGE = NO_SINGLE_WAY = 0
# Bit flags for an edge's role: it leaves (OPENS) or enters (CLOSES) a branching node.
OPENS, CLOSES = 1, 2
MINIMIZER_FRACTION = 0.4


class Shard:
    """One shard's documents, sorted by id and concatenated into an indexed word stream."""

    def __init__(self, documents: pa.Table, window: int) -> None:
        sorted_docs = documents.sort_by(
            [("doc_id", "ascending"), ("text", "ascending")]
        )
        self.doc_ids = sorted_docs["doc_id"]
        self.words = Words(sorted_docs["text"].combine_chunks())
        self.room = self.words.room()
        self.window = window

    @cached_property
    def node_places(self) -> np.ndarray:
        """Start positions of the nodes, which are n-grams of `window - 1` words."""
        return np.flatnonzero(self.room >= self.window - 1)

    def minimizers(self) -> np.ndarray:
        """Return the minimum n-gram hash within each node. Adjacent nodes usually share it."""
        ngram_size = max(1, int(self.window * MINIMIZER_FRACTION))
        ngram_hashes = sliding_reduce(self.words.hashes, ngram_size)
        return sliding_reduce(ngram_hashes, self.window - ngram_size, np.minimum)[
            self.node_places
        ]

    def nodes(self) -> np.ndarray:
        """Return the node hash at each position where a full node fits in the stream."""
        return sliding_reduce(self.words.hashes, self.window - 1)

    def edges(self) -> np.ndarray:
        """Return the window hash at each position, independent of the node hashes."""
        edges = np.full(len(self.words), NO_EDGE, np.uint64)
        positions = np.flatnonzero(self.room >= self.window)
        edges[positions] = sliding_reduce(self.words.hashes.byteswap(), self.window)[
            positions
        ]
        return edges

    def digests(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return a cryptographic digest of the exact words in each span."""
        spans = self.words.phrases(starts, starts + lengths)
        return pa.array(
            [hashlib.sha256(span).digest()[:16] for span in spans], pa.binary()
        )


def emit_minimizers(number: int, shard: Shard, n_buckets: int) -> pa.Table:
    """Send each distinct minimizer of a shard to its bucket."""
    minimizers = shard.minimizers()
    minimizers = np.sort(minimizers[find_runs(minimizers)[0]])
    distinct = minimizers[find_runs(minimizers)[0]]
    return _pack_messages(distinct, distinct % np.uint64(n_buckets), number)


def shared_minimizers(number: int, parcels: pa.Table) -> pa.Table:
    """Send each shard the minimizers it shares with at least one other shard."""
    minimizers, senders = _unpack_messages(parcels, np.dtype("<u8"))
    is_shared = is_duplicated(minimizers)
    return _pack_messages(minimizers[is_shared], senders[is_shared], number)


def offer_nodes(
    number: int, shard: Shard, parcels: pa.Table, n_buckets: int
) -> pa.Table:
    """Send each distinct node that may be duplicated to its bucket, with its edge-pair hash."""
    nodes = shard.nodes()[shard.node_places]
    edges = shard.edges()
    candidates = np.flatnonzero(
        _is_in_messages(shard.minimizers(), parcels) | is_duplicated(nodes)
    )
    candidates = candidates[np.argsort(nodes[candidates])]
    nodes = nodes[candidates]
    positions = shard.node_places[candidates]
    # No window starts at a document's last word, so edges never cross document boundaries.
    in_edges = edges[positions - 1]
    out_edges = edges[positions]
    is_boundary = (in_edges == NO_EDGE) | (out_edges == NO_EDGE)
    edge_pairs = np.where(is_boundary, NO_SINGLE_WAY, pair_hashes(in_edges, out_edges))
    edge_pairs[_is_branching(nodes, edge_pairs)] = NO_SINGLE_WAY
    distinct = np.rec.fromarrays([nodes, edge_pairs], NODE_DTYPE)[find_runs(nodes)[0]]
    return _pack_messages(distinct, distinct["node"] % np.uint64(n_buckets), number)


def branching_nodes(number: int, parcels: pa.Table) -> pa.Table:
    """Send each shard its nodes at which documents in the corpus diverge, merge, start or end."""
    records, senders = _unpack_messages(parcels, NODE_DTYPE)
    order = np.argsort(records["node"])
    branching = order[_is_branching(records["node"][order], records["way"][order])]
    return _pack_messages(records["node"][branching], senders[branching], number)


def _is_branching(nodes: np.ndarray, edge_pairs: np.ndarray) -> np.ndarray:
    """Flag nodes without a unique (incoming, outgoing) edge pair. `nodes` must be sorted."""
    run_starts = np.repeat(*find_runs(nodes))
    is_mismatch = (edge_pairs != edge_pairs[run_starts]) | (edge_pairs == NO_SINGLE_WAY)
    return np.bincount(run_starts[is_mismatch], minlength=len(nodes))[run_starts] > 0


def junction_edges(number: int, shard: Shard, parcels: pa.Table) -> pa.Table:
    """Return a shard's distinct edges at branching nodes, with first position and count `n`."""
    nodes, edges = shard.nodes(), shard.edges()
    is_branching = _is_in_messages(nodes, parcels)
    positions = np.flatnonzero(shard.room >= shard.window)
    positions = positions[is_branching[positions] | is_branching[positions + 1]]
    positions = positions[np.lexsort((edges[positions], nodes[positions]))]
    starts, counts = find_runs(nodes[positions], edges[positions])
    positions = positions[starts]
    return pa.table(
        {
            "node": nodes[positions].view(np.int64),
            "edge": edges[positions].view(np.int64),
            "shard": np.full(len(positions), number, np.int32),
            "doc_id": shard.doc_ids.take(shard.words.owners()[positions]),
            "place": positions,
            "n": counts,
            "role": (
                OPENS * is_branching[positions] + CLOSES * is_branching[positions + 1]
            ).astype(np.int8),
        }
    )


def spell_paths(number: int, shard: Shard, paths: pa.Table) -> pa.Table:
    """Add a `digest` of each path's words, read from its position in the source shard."""
    digests = shard.digests(paths["place"].to_numpy(), paths["length"].to_numpy())
    source_shard = np.full(len(paths), number, np.int32)
    return paths.set_column(0, "source_shard", [source_shard]).append_column(
        "digest", digests
    )


def cut_paths(number: int, shard: Shard, paths: pa.Table) -> pa.Table:
    """Remove spans that match a path's first edge and digest, keeping the source occurrence."""
    words = shard.words
    path_indices = pc.index_in(
        shard.edges().view(np.int64), paths["edge"].combine_chunks()
    )
    starts = np.flatnonzero(path_indices.is_valid().to_numpy(zero_copy_only=False))
    paths = paths.take(path_indices.drop_null())
    lengths = np.minimum(paths["length"].to_numpy(), shard.room[starts])
    is_source = (paths["source_shard"].to_numpy() == number) & (
        paths["place"].to_numpy() == starts
    )
    is_copy = (
        pc.equal(paths["digest"], shard.digests(starts, lengths)).to_numpy()
        & ~is_source
    )
    removal_mask = interval_mask(
        starts[is_copy], (starts + lengths)[is_copy], len(words)
    )
    return pa.table(
        {
            "doc_id": shard.doc_ids,
            "text": words.texts_without(removal_mask).cast(pa.string()),
            "n_words": words.counts,
            "n_removed": words.totals(removal_mask),
            "removed": _marked_spans(words, removal_mask),
        }
    )


def _marked_spans(words: Words, mask: np.ndarray) -> pa.Array:
    """Return each document's contiguous (start, end) word spans where `mask` is true."""
    doc_indices = words.owners()
    starts, lengths = find_runs(doc_indices, mask)
    starts, lengths = starts[mask[starts]], lengths[mask[starts]]
    local_starts = starts - words.bounds[doc_indices[starts]]
    spans = pa.StructArray.from_arrays(
        [local_starts, local_starts + lengths], ["start", "end"]
    )
    return pa.ListArray.from_arrays(np.searchsorted(starts, words.bounds), spans)


def _pack_messages(records: np.ndarray, receivers: np.ndarray, sender: int) -> pa.Table:
    order = np.argsort(receivers)
    starts, lengths = find_runs(receivers[order])
    buffers = [
        lengths_to_offsets(lengths) * records.itemsize,
        records[order].view(np.uint8),
    ]
    payloads = pa.Array.from_buffers(
        pa.large_binary(), len(starts), [None, *map(pa.py_buffer, buffers)]
    )
    return pa.table(
        {
            "receiver": receivers[order][starts].astype(np.int32),
            "sender": np.full(len(starts), sender, np.int32),
            "records": payloads.cast(pa.binary()),
        }
    )


def _is_in_messages(hashes: np.ndarray, parcels: pa.Table) -> np.ndarray:
    received_hashes, _ = _unpack_messages(parcels, hashes.dtype)
    return pc.is_in(hashes, pa.array(received_hashes)).to_numpy(zero_copy_only=False)


def _unpack_messages(
    parcels: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize all messages and return their records and the sender of each record."""
    lengths = pc.binary_length(parcels["records"]).to_numpy() // dtype.itemsize
    records = np.frombuffer(b"".join(parcels["records"].to_numpy()), dtype)
    return records, np.repeat(parcels["sender"].to_numpy(), lengths)
