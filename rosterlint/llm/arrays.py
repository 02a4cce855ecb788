"""Helpers for slicing Arrow batches and packing numeric arrays into binary values for shuffles."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def positions_in_runs(offsets: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its run."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(sizes_to_offsets(values)[offsets])


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of at most `max_bytes`, not counting each slice's first text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    for start, stop in pairwise(
        run_offsets(sizes_to_offsets(sizes)[1:] // max_bytes).tolist()
    ):
        yield slice(start, stop)


def encode_utf8(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Encode texts as UTF-8, treating nulls as empty strings."""
    return texts.cast(pa.binary()).fill_null(b"").to_pylist()


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each run into one binary value, which is several times smaller than a row per number."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack(
    packed: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `pack` into its values and run offsets."""
    packed = packed.cast(pa.binary())
    if isinstance(packed, pa.ChunkedArray):
        packed = packed.combine_chunks()
    _, byte_offsets, data = packed.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int32, len(packed) + 1, 4 * packed.offset
    )
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]).astype(np.int64) // values.itemsize
