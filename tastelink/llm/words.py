"""Split batches of texts into flat word arrays, using ASCII whitespace as the delimiter."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tastelink.llm.batches import lengths_to_offsets

WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\v\f\r"
# Odd multipliers from the SplitMix64 generator.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


class Words:
    """The words of a chunk of texts, flattened in order. Null texts have no words.

    Text `i` has `counts[i]` words, stored in `values[bounds[i]:bounds[i + 1]]`.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.texts = texts.cast(pa.large_string()).fill_null("")
        trimmed = pc.ascii_trim_whitespace(self.texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        self.values = word_lists.flatten()
        self.counts = (
            pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64)
        )
        self.bounds = lengths_to_offsets(self.counts)

    def __len__(self) -> int:
        return len(self.values)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def room(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    def totals(self, per_word: np.ndarray) -> np.ndarray:
        """Sum per-word integer values within each text."""
        return np.diff(lengths_to_offsets(per_word)[self.bounds])

    @cached_property
    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """The dictionary of distinct words, and each word's index into it."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return string_hashes(self.values)

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Return the words in each [start, end) range, joined by single spaces, as UTF-8."""
        words = self.values.cast(pa.large_binary())
        joined = pc.binary_join(
            pa.LargeListArray.from_arrays([0, len(words)], words),
            pa.scalar(b" ", words.type),
        )[0].as_py()
        offsets = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)
        slices = map(slice, memoryview(offsets[starts]), memoryview(offsets[ends] - 1))
        return map(joined.__getitem__, slices)

    def texts_without(self, drop_mask: np.ndarray) -> pa.Array:
        """Return the texts with the masked words and their trailing whitespace removed."""
        data, offsets = _utf8_buffers(self.texts)
        is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
        follows_space = np.append(True, is_space)
        follows_space[offsets] = True
        starts = np.flatnonzero(follows_space[:-1] & ~is_space)
        ends = np.minimum(
            np.append(starts, len(data))[1:], np.repeat(offsets[1:], self.counts)
        )
        drop_bounds = np.column_stack([starts[drop_mask], ends[drop_mask]]).ravel()
        run_lengths = np.diff(drop_bounds, prepend=0, append=len(data))
        output_data = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
        output_offsets = offsets - lengths_to_offsets(
            self.totals((ends - starts) * drop_mask)
        )
        return pa.LargeStringArray.from_buffers(
            len(self.texts), pa.py_buffer(output_offsets), pa.py_buffer(output_data)
        )


def _utf8_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string array that contains no nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    if not (len(strings) and data):
        return np.empty(0, np.uint8), np.zeros(len(strings) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Hash each string to 64 bits, reading short ones as two integers to avoid a Python loop."""
    data, offsets = _utf8_buffers(strings)
    starts, lengths = offsets[:-1], np.diff(offsets)
    uint64_view = np.ndarray(len(data) + 9, "<u8", np.pad(data, (0, 16)), strides=1)
    hashes = lengths.view(np.uint64)
    for offset in (0, 8):
        block = uint64_view[starts + offset] & LOW_BYTE_MASKS.take(
            lengths - offset, mode="clip"
        )
        hashes = pair_hashes(hashes, block)
    long_idx = np.flatnonzero(lengths > 16)
    hashes[long_idx] = [
        xxhash.xxh3_64_intdigest(data[offsets[i] : offsets[i + 1]]) for i in long_idx
    ]
    return hashes


def pair_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise into order-dependent hashes."""
    mixed = left * HASH_MULTIPLIER
    mixed += right
    mixed ^= mixed >> np.uint64(32)
    mixed *= MIX_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def sliding_reduce(
    values: np.ndarray, window_size: int, merge: Callable[..., np.ndarray] = pair_hashes
) -> np.ndarray:
    """Reduce each sliding window of `window_size` values in O(log window_size) passes."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = merge(values[:-step], values[step:])
        span += step
    return values
