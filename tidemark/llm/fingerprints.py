"""Fingerprints of byte strings: the smallest hash of the short strings in a window."""

from __future__ import annotations

import numpy as np

STARTS_AT_ONCE = 1 << 20  # windows hashed at a time, so that memory does not follow a text's length


def smallest_hashes(data: bytes, length: int, gram: int) -> np.ndarray:
    """For each string of ``length`` bytes in ``data``, the smallest hash of its strings of ``gram``
    bytes. It depends on the string alone. ``gram`` is 8 or more."""
    words = np.ndarray((len(data) - 7,), "<u8", buffer=data, strides=(1,))
    n = len(data) - gram + 1
    low = words[:n] * np.uint64(0x9E3779B97F4A7C15)
    for at in sorted({*range(8, gram - 7, 8), gram - 8}):
        low ^= low >> np.uint64(29)
        low ^= words[at:at + n]
        low *= np.uint64(0xBF58476D1CE4E5B9)
    low ^= low >> np.uint64(32)
    width, window = 1, length - gram + 1
    while width * 2 <= window:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    return np.minimum(low[:len(low) - (window - width)], low[window - width:])
