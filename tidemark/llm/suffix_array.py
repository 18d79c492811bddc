"""Suffix arrays of byte strings by induced sorting, in numpy.

Suffixes are classed as smaller or larger than their right neighbour. The leftmost smaller
ones are sorted by their substrings, then recursively by pairs of names, and induce the order
of all others in two linear passes. A pass goes through the 256 first bytes in order and
moves all suffixes of a bucket at once; runs of one byte take one step for each repetition.

Order is needed, and guaranteed, only up to ``depth`` bytes: suffixes that agree so far
stand side by side in any order.
"""

from __future__ import annotations

import numpy as np


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the one after it; the last is larger than the empty suffix."""
    n = len(text)
    rise = np.zeros(n, np.int8)
    rise[:-1] = np.sign(text[1:].astype(np.int16) - text[:-1])
    rise[-1] = -1
    decided = np.where(rise != 0, np.arange(n), n)
    return rise[np.minimum.accumulate(decided[::-1])[::-1]] > 0


def _deal(suffixes: np.ndarray, text: np.ndarray, buckets: list[list[np.ndarray]]) -> None:
    """Append suffixes to the buckets of their first bytes, keeping their order."""
    if not len(suffixes):
        return
    first = text[suffixes]
    order = np.argsort(first, kind="stable")
    suffixes, first = suffixes[order], first[order]
    edges = np.flatnonzero(np.diff(first)) + 1
    for part, byte in zip(np.split(suffixes, edges), first[np.concatenate([[0], edges])].tolist()):
        buckets[byte].append(part)


def _join(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate(parts) if parts else np.empty(0, np.int64)


def _induced(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """The order of all suffixes that the given order of the leftmost smaller ones induces."""
    seeds: list[list[np.ndarray]] = [[] for _ in range(256)]
    _deal(leftmost, text, seeds)

    def step(suffixes: np.ndarray, byte: int, to_smaller: bool, buckets) -> np.ndarray:
        """Deal out the left neighbours of one class; returns those of the same bucket."""
        left = suffixes[suffixes > 0] - 1
        left = left[smaller[left] == to_smaller]
        same = text[left] == byte
        _deal(left[~same], text, buckets)
        return left[same]

    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([len(text) - 1]))
    larger = []
    for byte in range(256):
        wave, found = _join(waiting[byte]), []
        while len(wave):
            found.append(wave)
            wave = step(wave, byte, False, waiting)
        step(_join(seeds[byte]), byte, False, waiting)
        larger.append(_join(found))

    waiting = [[] for _ in range(256)]
    order = []
    for byte in range(255, -1, -1):
        wave, found = _join(waiting[byte]), []
        while len(wave):
            found.append(wave)
            wave = step(wave, byte, True, waiting)
        step(larger[byte][::-1], byte, True, waiting)
        order += [_join(found)[::-1], larger[byte]]
    return np.concatenate(order[::-1])


def _names(text: np.ndarray, leftmost: np.ndarray, sorted_: np.ndarray, depth: int) -> np.ndarray:
    """A rank for the substring of each leftmost smaller suffix, which ends where the next
    one starts; substrings that agree for ``depth`` bytes share a rank."""
    n = len(text)
    ends = np.empty(n, np.int64)
    ends[leftmost] = np.append(leftmost[1:] + 1, n)
    a, b = sorted_[:-1], sorted_[1:]
    length = ends[a] - a
    equal = length == ends[b] - b
    active = np.flatnonzero(equal)
    for k in range(depth):
        active = active[length[active] > k]
        if not len(active):
            break
        differ = text[a[active] + k] != text[b[active] + k]
        equal[active[differ]] = False
        active = active[~differ]
    # The last substring ends with the text, which is smaller than any byte.
    equal &= (ends[a] < n) & (ends[b] < n)
    ranks = np.empty(n, np.int64)
    ranks[sorted_] = np.concatenate([[0], np.cumsum(~equal)])
    return ranks[leftmost]


def _sorted_names(names: np.ndarray, covered: int, depth: int) -> np.ndarray:
    """The order of the suffixes of a string of names: pairs of neighbours are named until all
    names differ, or cover ``depth`` bytes."""
    if covered >= depth or names.max(initial=0) + 1 == len(names):
        return np.argsort(names, kind="stable")
    after = np.zeros(len(names), np.int64)
    after[:-covered] = names[covered:] + 1
    pairs = np.unique(names * (names.max() + 2) + after, return_inverse=True)[1]
    return _sorted_names(pairs, covered * 2, depth)


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """The starts of all suffixes of the bytes ``text``, sorted by their first ``depth`` bytes."""
    if not len(text):
        return np.empty(0, np.int64)
    smaller = smaller_than_next(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost) > 1:
        is_leftmost = np.zeros(len(text), bool)
        is_leftmost[leftmost] = True
        order = _induced(text, smaller, leftmost)
        names = _names(text, leftmost, order[is_leftmost[order]], depth)
        leftmost = leftmost[_sorted_names(names, 1, depth)]
    return _induced(text, smaller, leftmost)


def shares_prefix(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For the suffixes in ``order``: does each share ``length`` bytes with the one before it?

    The common prefixes are compared in text order (permuted), where neighbours lie close
    together in memory. Each suffix must have ``length`` bytes, and ``length`` be 8 or more.
    """
    before = np.full(len(text), -1)
    before[order[1:]] = order[:-1]
    at = np.flatnonzero(before >= 0)
    words = np.ndarray((len(text) - 7,), "<u8", buffer=np.ascontiguousarray(text), strides=(1,))
    for k in [*range(0, length - 8, 8), length - 8]:
        at = at[words[at + k] == words[before[at] + k]]
    shared = np.zeros(len(text), bool)
    shared[at] = True
    return shared[order]
