"""Ragged arrays: variable-length lists stored as a flat values array plus start offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def reduce_lists(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each list with `ufunc`. Empty lists reduce to 0."""
    non_empty = offsets[1:] > offsets[:-1]
    reduced = ufunc.reduceat(values, offsets[:-1][non_empty])
    result = np.zeros((len(non_empty), *values.shape[1:]), reduced.dtype)
    result[non_empty] = reduced
    return result


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def to_lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and values of a numeric list column, which must not contain nulls."""
    lists = whole(lists)
    offsets = lengths_to_offsets(lists.value_lengths().to_numpy())
    return offsets, lists.flatten().to_numpy()


def to_binary(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Wrap `data` in an Arrow binary array without copying it."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and bytes of a string or binary column, which must not contain nulls."""
    column = whole(column).cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def whole(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    if isinstance(column, pa.Array):
        return column
    return column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()


def pack_numbers(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Encode each list of non-negative integers as LEB128 (seven bits per byte, low bits first)."""
    remaining = values.astype(np.uint64)
    widths = np.ones(len(remaining), np.int64)
    for shift in range(7, int(remaining.max(initial=0)).bit_length(), 7):
        widths += remaining >= 1 << shift
    starts = lengths_to_offsets(widths)
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(remaining):
        has_more = remaining > 127
        data[positions] = remaining.astype(np.uint8) | has_more.view(np.uint8) << 7
        remaining = remaining[has_more] >> 7
        positions = positions[has_more] + 1
    return to_binary(starts[offsets], data)


def unpack_numbers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `pack_numbers` back into offsets and values."""
    byte_offsets, data = from_binary(column)
    starts = np.concatenate([[0], np.flatnonzero(data < 128) + 1])
    widths = np.diff(starts)
    values = (data[starts[:-1]] & 127).astype(np.int64)
    for byte_idx in range(1, widths.max(initial=0)):
        pending = np.flatnonzero(widths > byte_idx)
        values[pending] |= (data[starts[pending] + byte_idx] & 127).astype(
            np.int64
        ) << 7 * byte_idx
    return np.searchsorted(starts, byte_offsets), values
