"""Compact encoding for messages between graph blocks.

The shuffle codec only finds repeated byte strings, so it compresses flags, small numbers and recurring labels poorly.
"""

from __future__ import annotations

import zlib

import numpy as np


def _compress_array(numbers: np.ndarray) -> tuple[str, bytes]:
    """Split ``numbers`` into byte planes and entropy-code each one separately. Return the dtype and the bytes."""
    compressor = zlib.compressobj(strategy=zlib.Z_RLE)
    planes = numbers.view(np.uint8).reshape(-1, numbers.itemsize).T
    chunks = [
        compressor.compress(plane.tobytes()) + compressor.flush(zlib.Z_BLOCK)
        for plane in planes
    ]
    return numbers.dtype.str, b"".join([*chunks, compressor.flush()])


def _decompress_array(squeezed: tuple[str, bytes]) -> np.ndarray:
    dtype, compressed = squeezed
    planes = np.frombuffer(zlib.decompress(compressed), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return np.stack(planes, axis=1).ravel().view(dtype)


def encode(sender_mask: np.ndarray, values: np.ndarray, ids: np.ndarray) -> tuple:
    """Encode a message from a ``sender_mask`` over boundary vertices and the senders' ``values`` and ``ids``.

    Values with the same dtype as ``ids`` are treated as labels and dictionary-encoded. A label equal to its sender's
    id needs no dictionary entry.
    """
    arrays = [values]
    if values.dtype == ids.dtype:
        differs_from_id = values != ids
        labels, label_indices = np.unique(values[differs_from_id], return_inverse=True)
        codes = np.zeros(len(values), np.min_scalar_type(len(labels)))
        codes[differs_from_id] = label_indices + 1
        arrays = [codes, np.diff(labels, prepend=[0, 0])]
    return tuple(map(_compress_array, (np.packbits(sender_mask), *arrays)))


def decode(message: tuple, boundary_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode a message into the senders' indices in ``boundary_ids`` and their values."""
    bitmap, values, *deltas = map(_decompress_array, message)
    indices = np.flatnonzero(np.unpackbits(bitmap))
    return indices, (
        np.where(values > 0, np.cumsum(deltas)[values], boundary_ids[indices])
        if deltas
        else values
    )
