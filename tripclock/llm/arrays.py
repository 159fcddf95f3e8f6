"""NumPy and Arrow helpers for variable-length segments stored contiguously in a flat array."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer of a string or binary array and its offsets, including the final end offset.

    Nulls are treated as empty values.
    """
    if values.null_count:
        values = values.fill_null(pa.scalar("").cast(values.type))
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, len(values) + 1 + values.offset
    )
    offsets = offsets[values.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array; the inverse of :func:`buffers`. ``offsets`` are in bytes for any ``data`` dtype."""
    arrow_buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, arrow_buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits of any magnitude to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
