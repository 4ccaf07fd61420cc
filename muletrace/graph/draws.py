"""Repeatable draws for arrays of ids, anew at each turn. They equal the SQL functions that they name."""

from __future__ import annotations

import numpy as np

_SEED = 42
_XX = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> (8 * values.itemsize - bits)


def _avalanche(
    values: np.ndarray, shifts: tuple[int, ...], factors: tuple[int, ...]
) -> np.ndarray:
    for shift, factor in zip(shifts, (*factors, 1)):
        values = (values ^ values >> shift) * factor
    return values


def hash_priorities(turn: int, ids: np.ndarray) -> np.ndarray:
    """``xxhash64(turn, id)``."""
    seed = np.array([turn], np.uint64) * _XX[0] ^ (_SEED + _XX[4] + 4)
    seed = _avalanche(_rotate_left(seed, 23) * _XX[1] + _XX[2], (33, 29, 32), _XX[1:3])
    mixed = (seed + _XX[4] + 8) ^ _rotate_left(
        ids.astype(np.uint64) * _XX[1], 31
    ) * _XX[0]
    return _avalanche(
        _rotate_left(mixed, 27) * _XX[0] + _XX[3], (33, 29, 32), _XX[1:3]
    ).view(np.int64)


def lots(ids: np.ndarray, turn: int) -> np.ndarray:
    """``hash(id, turn)``, without a sign."""
    mixed = np.full(len(ids), _SEED, np.uint32)
    for words in ((ids, ids >> 32), (np.array([turn]),)):
        for word in words:
            scrambled = (
                _rotate_left(word.astype(np.uint32) * 0xCC9E2D51, 15) * 0x1B873593
            )
            mixed = _rotate_left(mixed ^ scrambled, 13) * 5 + 0xE6546B64
        mixed = _avalanche(
            mixed ^ 4 * len(words), (16, 13, 16), (0x85EBCA6B, 0xC2B2AE35)
        )
    return mixed
