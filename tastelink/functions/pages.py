"""Compact, lossless encoding for pages of entries that are replicated across many tiles.

Sorted ids are delta-encoded as varints (seven bits per byte). Double columns use the smallest byte
width per page that represents all of that page's values exactly. Missing values decode as NaN.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PAGES_PER_BATCH = 2048
ENTRIES_PER_BATCH = 50_000
# Width 1 is fixed-point in steps of 0.5. A page with only missing values uses zero bytes.
WIDTHS = (8, 4, 2, 1)
MISSING_HALVES = -128


def paginate_batches(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], page_size: int
) -> Iterator[pa.RecordBatch]:
    """Group up to `page_size` consecutive rows with equal `keys` into one row.

    Non-key columns are collected into lists.
    """
    for batch in filter(len, batches):
        is_start = np.arange(len(batch)) % page_size == 0
        for key in keys:
            values = batch[key].to_numpy(zero_copy_only=False)
            is_start[1:] |= values[1:] != values[:-1]
        starts = np.flatnonzero(is_start)
        offsets = np.append(starts, len(batch))
        columns = [
            (
                column.take(starts)
                if name in keys
                else pa.ListArray.from_arrays(offsets, column)
            )
            for name, column in zip(batch.column_names, batch.columns, strict=True)
        ]
        yield pa.record_batch(columns, batch.column_names)


def pack_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode `owner` and the list-of-double columns as binary, and add each page's `_size`."""
    for batch in filter(len, batches):
        sizes = batch["owner"].value_lengths().to_numpy()
        columns = dict(zip(batch.column_names, batch.columns, strict=True))
        for name, column in columns.items():
            if name == "owner":
                columns[name] = _pack_ids(column.flatten().to_numpy(), sizes)
            elif getattr(column.type, "value_type", None) == pa.float64():
                values = column.flatten().to_numpy(zero_copy_only=False)
                columns[name] = _pack_doubles(values, sizes)
        yield pa.record_batch(columns | {"_size": pa.array(sizes, pa.int32())})


def unpack(pages: pa.Table, name: str) -> np.ndarray:
    """Decode one column of all pages into a flat array. Doubles become float32 when lossless."""
    if pa.types.is_nested(pages[name].type):
        return pc.list_flatten(pages[name]).to_numpy()
    decode, dtype = (
        (_unpack_ids, np.int64) if name == "owner" else (_unpack_doubles, np.float32)
    )
    batches = filter(len, pages.to_batches(PAGES_PER_BATCH))
    chunks = (decode(batch[name], batch["_size"].to_numpy()) for batch in batches)
    return np.concatenate([np.empty(0, dtype), *chunks])


def unfold_pages(
    batches: Iterator[pa.RecordBatch], listed: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Decode and explode the `listed` columns to one row per entry, repeating the other columns."""
    for batch in filter(len, batches):
        chunk_ids = batch["_size"].to_numpy().cumsum() // ENTRIES_PER_BATCH
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(batch)]
        ):
            pages = pa.table(batch.slice(start, end - start))
            page_idx = np.arange(len(pages)).repeat(pages["_size"].to_numpy())
            columns = {
                name: (
                    _unpack_to_arrow(pages, name)
                    if name in listed
                    else pages[name].take(page_idx)
                )
                for name in pages.column_names
            }
            yield from pa.table(columns).to_batches()


def _unpack_to_arrow(pages: pa.Table, name: str) -> pa.Array | pa.ChunkedArray:
    if pa.types.is_nested(pages[name].type):
        return pc.list_flatten(pages[name])
    return pa.array(
        unpack(pages, name), pa.int64() if name == "owner" else pa.float64()
    )


def _to_binary_array(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(np.append(0, ends).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(ends), buffers)


def _concat_bytes(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_numpy(zero_copy_only=False)), np.uint8)


def _pack_ids(ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
    ids = ids.astype(np.uint64)
    starts = sizes.cumsum() - sizes
    deltas = np.diff(ids, prepend=ids[:1])
    deltas[starts] = ids[starts]
    lengths = 1 + sum(deltas >> shift > 0 for shift in range(7, 64, 7))
    ends = lengths.cumsum()
    shifts = 7 * (np.arange(ends[-1]) - (ends - lengths).repeat(lengths))
    data = (deltas.repeat(lengths) >> shifts.astype(np.uint8)).astype(np.uint8) | 128
    data[ends - 1] &= 127
    return _to_binary_array(data, ends[starts + sizes - 1])


def _unpack_ids(column: pa.Array, sizes: np.ndarray) -> np.ndarray:
    data = _concat_bytes(column)
    offsets = np.flatnonzero(data < 128)
    deltas = data[offsets].astype(np.uint64)
    rows = np.arange(len(offsets))
    while len(rows):
        has_more_bytes = data[offsets - 1] >= 128
        rows = rows[has_more_bytes]
        offsets = offsets[has_more_bytes] - 1
        deltas[rows] = deltas[rows] << 7 | data[offsets] & 127
    totals = deltas.cumsum()
    return (totals - (totals - deltas)[sizes.cumsum() - sizes].repeat(sizes)).view(
        np.int64
    )


def _downcast_doubles(values: np.ndarray, width: int) -> np.ndarray:
    with np.errstate(all="ignore"):
        if width > 1:
            return values.astype(f"<f{width}").view(np.uint8)
        return (
            np.where(np.isnan(values), MISSING_HALVES, 2 * values)
            .astype(np.int8)
            .view(np.uint8)
        )


def _decode_floats(data: np.ndarray, width: int) -> np.ndarray:
    if width > 1:
        return data.view(f"<f{width}")
    fixed_point = data.view(np.int8)
    return np.where(fixed_point == MISSING_HALVES, np.nan, fixed_point / np.float32(2))


def _pack_doubles(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    min_widths = np.zeros(len(values), np.uint8)
    for width in WIDTHS:
        decoded = _decode_floats(_downcast_doubles(values, width), width)
        min_widths[
            (decoded == values) & (np.signbit(decoded) == np.signbit(values))
        ] = width
    page_widths = np.maximum.reduceat(min_widths, sizes.cumsum() - sizes)
    value_widths = page_widths.repeat(sizes)
    byte_widths = page_widths.repeat(sizes * page_widths)
    data = np.empty(len(byte_widths), np.uint8)
    for width in WIDTHS:
        data[byte_widths == width] = _downcast_doubles(
            values[value_widths == width], width
        )
    return _to_binary_array(data, (sizes * page_widths).cumsum())


def _unpack_doubles(column: pa.Array, sizes: np.ndarray) -> np.ndarray:
    data = _concat_bytes(column)
    lengths = pc.binary_length(column).to_numpy()
    page_widths = (lengths // sizes).astype(np.uint8)
    value_widths = page_widths.repeat(sizes)
    byte_widths = page_widths.repeat(lengths)
    values = np.full(
        len(value_widths), np.nan, np.float64 if 8 in page_widths else np.float32
    )
    for width in WIDTHS:
        if width in page_widths:
            values[value_widths == width] = _decode_floats(
                data[byte_widths == width], width
            )
    return values
