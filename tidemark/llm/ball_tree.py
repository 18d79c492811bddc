"""Exact maximum inner product search of one block of vectors with a ball tree, in numpy."""

from __future__ import annotations

import numpy as np

LEAF = 256


def as_exact(vectors: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both sets in a type whose inner products are exact: doubles where all sums stay below
    2^53, else Python integers."""
    largest = np.abs(vectors).max(initial=0) * np.abs(others).max(initial=0) * max(1, vectors.shape[1])
    return (vectors, others) if largest < 2**52 else (
        np.array([[int(x) for x in v] for v in vectors], object).reshape(vectors.shape),
        np.array([[int(x) for x in v] for v in others], object).reshape(others.shape))


class BallTree:
    """Balls around ever smaller halves of the vectors; the last level's balls are the leaves."""

    def __init__(self, vectors: np.ndarray):
        self.order = np.arange(len(vectors))
        self.levels: list[list[tuple[int, int, np.ndarray, float]]] = []
        bounds = [(0, len(vectors))]
        while True:
            level = []
            for a, b in bounds:
                own = vectors[self.order[a:b]]
                center = own.mean(axis=0)
                level.append((a, b, center, float(np.sqrt(((own - center) ** 2).sum(axis=1).max()))))
            self.levels.append(level)
            if max(b - a for a, b in bounds) <= LEAF:
                break
            halves = []
            for a, b in bounds:
                own, half = vectors[self.order[a:b]], (b - a) // 2
                split = np.argpartition(own[:, np.argmax(own.var(axis=0))], half)
                self.order[a:b] = self.order[a:b][split]
                halves += [(a, a + half), (a + half, b)]
            bounds = halves

    def leaf_bounds(self, queries: np.ndarray, floor: np.ndarray) -> np.ndarray:
        """An upper bound for each query and leaf; a ball below a query's ``floor`` closes all balls in it."""
        norms = np.sqrt((queries ** 2).sum(axis=1))
        bounds = np.full((len(queries), 1), np.inf)
        for depth, level in enumerate(self.levels):
            if depth:
                bounds = np.repeat(bounds, 2, axis=1)
            open_ = np.flatnonzero((bounds >= floor[:, None]).any(axis=0))
            if len(open_):
                centers = np.array([level[k][2] for k in open_])
                reach = queries @ centers.T + norms[:, None] * np.array([level[k][3] for k in open_])
                bounds[:, open_] = np.minimum(bounds[:, open_], reach)
        return bounds + 1e-9 * np.abs(bounds) + 0.25  # scores are whole numbers; this covers rounding


def search(tree: BallTree, vectors: np.ndarray, queries: np.ndarray, k: int, floor: np.ndarray):
    """The ``k`` best vectors of every query: yields (query, vector, score) arrays.

    ``floor`` holds for each query a score that ``k`` vectors elsewhere reach: lower ones are
    left out. Equal scores go to the vector that comes first.
    """
    n = len(vectors)
    exact, own = as_exact(vectors, queries)
    kind = np.int64 if exact.dtype != object and np.abs(floor[np.isfinite(floor)]).max(initial=1) * n < 2**62 \
        and np.abs(exact).max(initial=1) * np.abs(own).max(initial=1) * exact.shape[1] * n < 2**62 else object
    lowest = -2**62 if kind is np.int64 else -2**200
    # A key holds the score and, for ties, the vector's place: the larger key wins.
    start = np.array([int(f) * n - 1 if np.isfinite(f) else lowest for f in floor], kind)
    best = np.repeat(start[:, None], k, axis=1)
    bounds = tree.leaf_bounds(queries, floor)
    leaves = tree.levels[-1]

    def visit(leaf: int, asked: np.ndarray) -> None:
        places = tree.order[leaves[leaf][0]:leaves[leaf][1]]
        scores = own[asked] @ exact[places].T
        keys = scores.astype(kind) * n + (n - 1 - places)
        best[asked] = -np.sort(-np.concatenate([best[asked], keys], axis=1), axis=1)[:, :k]

    nearest = bounds.argmax(axis=1)
    for leaf in np.unique(nearest):
        visit(leaf, np.flatnonzero(nearest == leaf))
    for leaf in np.argsort(-bounds.max(axis=0)):
        worst = best[:, -1] // n
        asked = np.flatnonzero((bounds[:, leaf] >= worst) & (nearest != leaf))
        if len(asked):
            visit(leaf, asked)
    query, rank = np.nonzero(best > start[:, None])
    keys = best[query, rank]
    return query, (n - 1 - keys % n).astype(np.int64), keys // n
