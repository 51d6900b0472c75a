"""Hashed byte n-grams of texts, as numpy arrays."""

from __future__ import annotations

import numpy as np

_MIX = np.uint64(0x9E3779B97F4A7C15)


def hashed_trigrams(data: np.ndarray, bits: int) -> np.ndarray:
    """Bucket (0 to 2**bits - 1) of every three neighbouring bytes of ``data`` (uint8)."""
    if len(data) < 3:
        return np.zeros(0, np.int64)
    wide = data.astype(np.uint64)
    grams = wide[:-2] << np.uint64(16) | wide[1:-1] << np.uint64(8) | wide[2:]
    return (grams * _MIX >> np.uint64(64 - bits)).astype(np.int64)
