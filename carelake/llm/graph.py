"""A pruned neighbour graph over vectors, and range search on it.

All vectors have length 1. Searches of many queries advance together, each
step being a few array operations.
"""

from __future__ import annotations

import numpy as np

# Neighbours of a vector, places of a search's list of best finds, how much
# closer to a neighbour than to the vector itself another one must be to be
# pruned, and queries that advance together.
NEIGHBOURS, LIST, SLACK, TOGETHER = 24, 48, 1.2, 512


def _dots(vectors: np.ndarray, places: np.ndarray, queries: np.ndarray) -> np.ndarray:
    return np.einsum("qrd,qd->qr", vectors[places], queries)


class Graph:
    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors.astype(np.float32)
        n = len(vectors)
        self.medoid = int((self.vectors @ self.vectors.mean(0)).argmax())
        draw = np.random.default_rng(n)
        width = min(NEIGHBOURS, max(n - 1, 1))
        # Random others to start from; in small sets these are all others.
        steps = np.argsort(draw.random((n, n - 1)), 1)[:, :width] + 1 if 1 < n <= 4 * NEIGHBOURS else \
            draw.integers(1, max(n, 2), (n, width))
        self.near = (np.arange(n)[:, None] + steps) % n
        if n > width + 1:
            for slack in (1.0, SLACK):
                self._improve(slack)

    def _improve(self, slack: float) -> None:
        """Link every vector to what a search for it meets, pruned, and back."""
        n, width = self.near.shape
        near = np.empty_like(self.near)
        for a in range(0, n, TOGETHER):
            own = np.arange(a, min(a + TOGETHER, n))
            found, _ = self.search(self.vectors[own])
            near[own] = self._prune(own, np.concatenate([found, self.near[own]], 1), slack)
        back = np.argsort(near.ravel(), kind="stable")
        to, source = near.ravel()[back], back // width
        place = np.arange(len(to)) - np.searchsorted(to, to)
        fits = place < width
        reverse = np.repeat(np.arange(n)[:, None], width, 1)
        reverse[to[fits], place[fits]] = source[fits]
        for a in range(0, n, TOGETHER):
            own = np.arange(a, min(a + TOGETHER, n))
            self.near[own] = self._prune(own, np.concatenate([near[own], reverse[own]], 1), slack)

    def _prune(self, own: np.ndarray, others: np.ndarray, slack: float) -> np.ndarray:
        """Up to ``NEIGHBOURS`` of ``others``, nearest first, without those closer to one already taken."""
        others = np.sort(others, 1)
        far = 1 - _dots(self.vectors, others, self.vectors[own])
        far[(others == own[:, None]) | (np.diff(others, axis=1, prepend=-1) == 0)] = np.inf
        between = 1 - np.einsum("qad,qbd->qab", self.vectors[others], self.vectors[others])
        row, left, out = np.arange(len(own)), far.copy(), np.repeat(own[:, None], self.near.shape[1], 1)
        for i in range(out.shape[1]):
            best = left.argmin(1)
            some = np.isfinite(left[row, best])
            if not some.any():
                break
            out[some, i] = others[row, best][some]
            left[slack * between[row, best] <= far] = np.inf
            left[row, best] = np.inf
        return out

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Greedy search from the medoid: the best finds of each query, and all vectors it has met."""
        q, n = len(queries), len(self.vectors)
        row = np.arange(q)[:, None]
        best = np.full((q, LIST), self.medoid)
        score = np.full((q, LIST), -np.inf, np.float32)
        score[:, 0] = queries @ self.vectors[self.medoid]
        done = np.zeros((q, LIST), bool)
        met = np.zeros((q, n), bool)
        met[:, self.medoid] = True
        while True:
            open_ = np.where(done | np.isinf(score), -np.inf, score)
            take = np.argpartition(-open_, 3, 1)[:, :4]
            alive = np.isfinite(open_[row, take])
            if not alive.any():
                return best, met
            done[row, take] = True
            others = self.near[best[row, take]].reshape(q, -1)
            others = np.sort(np.where(np.repeat(alive, self.near.shape[1], 1), others, self.medoid), 1)
            new = ~met[row, others] & (np.diff(others, axis=1, prepend=-1) != 0)
            met[row, others] = True
            scores = np.where(new, _dots(self.vectors, others, queries), -np.inf)
            best, score = np.concatenate([best, others], 1), np.concatenate([score, scores], 1)
            done = np.concatenate([done, ~new], 1)
            keep = np.argpartition(-score, LIST - 1, 1)[:, :LIST]
            best, score, done = best[row, keep], score[row, keep], done[row, keep]

    def within(self, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (a, b): b is at least as similar to a as ``least`` of a says.

        A search starts at the medoid and at the vector's own neighbours, since
        tight clusters may only be linked among themselves. It goes on from
        all vectors in range, along links in both directions, until that
        brings no more.
        """
        pairs, (n, width) = [], self.near.shape
        one, other = np.repeat(np.arange(n), width), self.near.ravel()
        order = np.argsort(np.r_[one, other], kind="stable")
        linked, ends = np.r_[other, one][order], np.cumsum(np.bincount(np.r_[one, other], minlength=n))
        counts = np.diff(ends, prepend=0)
        for a in range(0, len(least), TOGETHER):
            own, limit = self.vectors[a:a + TOGETHER], least[a:a + TOGETHER]
            _, met = self.search(own)
            met[np.arange(len(own))[:, None], self.near[a:a + TOGETHER]] = True
            query, found = np.nonzero(met)
            while len(query):
                close = np.einsum("id,id->i", own[query], self.vectors[found]) >= limit[query]
                query, found = query[close], found[close]
                pairs.append((query + a, found))
                more = counts[found]
                query = np.repeat(query, more)
                found = linked[np.repeat(ends[found] - np.cumsum(more), more) + np.arange(more.sum())]
                new = ~met[query, found]
                query, found = np.unique(np.stack([query[new], found[new]]), axis=1)
                met[query, found] = True
        one, other = (np.concatenate(x) for x in zip(*pairs, strict=True)) if pairs else (np.zeros(0, int),) * 2
        return one[one != other], other[one != other]
