"""A ball tree over sparse vectors of whole numbers, searched for the largest inner products.

A query is a set of terms, so its inner product with a vector is the sum of the vector's values there.
Every node keeps the mean of its documents' vectors and, for each group of terms, the largest
distance of a document from it. No document below the node can score higher than the mean's
sum over the query's terms plus, over the groups, that distance times the root of the number of
query terms in the group.
"""

from __future__ import annotations

import heapq

import numpy as np

ROUNDING = 1e-9  # far above the relative error of any sum of doubles made here


class BallTree:
    """Documents' vectors: ``terms`` and ``values`` of document i from ``starts[i]`` on, none empty.

    ``group`` has a group number below ``groups`` for each term.
    """

    def __init__(self, ids: list, starts: np.ndarray, terms: np.ndarray, values: np.ndarray, group: np.ndarray,
                 groups: int, leaf: int = 16):
        self.group, self.groups, self.size = group, groups, len(group)
        sizes = np.diff(starts, append=len(terms))
        self.nodes = []
        todo = [(None, np.arange(len(ids)))]
        while todo:
            parent, rows = todo.pop()
            n = sizes[rows]
            offsets = np.cumsum(n) - n
            at = np.repeat(starts[rows] - offsets, n) + np.arange(n.sum())
            t, v = terms[at], values[at]
            mean, reach = self._ball(len(rows), np.repeat(np.arange(len(rows)), n), t, v.astype(float))
            used = np.flatnonzero(mean)
            node = {"terms": used, "mean": mean[used], "reach": reach, "below": []}
            if parent is not None:
                parent["below"].append(len(self.nodes))
            self.nodes.append(node)
            if len(rows) <= leaf:
                node["leaf"] = ([ids[r] for r in rows], offsets, t, v)
                continue
            near = self._side(mean, offsets, t, v.astype(float))
            middle = len(rows) // 2
            split = np.argpartition(near, middle)
            todo += [(node, rows[split[:middle]]), (node, rows[split[middle:]])]

    def _ball(self, n: int, row: np.ndarray, t: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The mean vector, and each group's largest distance from it, rounded up."""
        mean = np.bincount(t, v, self.size) / n
        square = np.bincount(self.group, mean * mean, self.groups)
        cell = row * self.groups + self.group[t]
        apart = np.bincount(cell, v * (v - 2 * mean[t]), n * self.groups).reshape(n, self.groups)
        error = ROUNDING * (square + np.bincount(self.group[t], v * v, self.groups))
        return mean, np.sqrt(np.maximum(apart.max(axis=0) + square, 0) + error)

    @staticmethod
    def _side(mean: np.ndarray, offsets: np.ndarray, t: np.ndarray, v: np.ndarray) -> np.ndarray:
        """How much nearer each document is to one of two documents that lie far apart."""
        norm = np.add.reduceat(v * v, offsets)

        def distance(point):
            return norm - 2 * np.add.reduceat(v * point[t], offsets)

        def vector(i):
            end = offsets[i + 1] if i + 1 < len(offsets) else len(t)
            return np.bincount(t[offsets[i]:end], v[offsets[i]:end], len(mean))

        one = vector(int(distance(mean).argmax()))
        other = vector(int(distance(one).argmax()))
        return distance(one) - distance(other)

    def search(self, terms: np.ndarray, k: int, best: list) -> int:
        """Put the k highest-scoring documents into the heap ``best``; returns how many leaves were read.

        Entries are (score, -id) for whole scores above 0; those already there count.
        """
        exact = np.zeros(self.size, np.int64)
        exact[terms] = 1
        query = exact.astype(float)
        norms = np.sqrt(np.bincount(self.group[terms], minlength=self.groups))

        def bound(i):
            node = self.nodes[i]
            return (query[node["terms"]] @ node["mean"] + norms @ node["reach"]) * (1 + ROUNDING) + 1

        open_nodes, leaves = [(-bound(0), 0)], 0
        while open_nodes:
            highest, i = heapq.heappop(open_nodes)
            if len(best) == k and -highest < best[0][0]:
                break
            node = self.nodes[i]
            for below in node["below"]:
                heapq.heappush(open_nodes, (-bound(below), below))
            if "leaf" in node:
                leaves += 1
                ids, offsets, t, v = node["leaf"]
                scores = np.add.reduceat(exact[t] * v, offsets)
                for r in np.flatnonzero(scores >= (best[0][0] if len(best) == k else 1)).tolist():
                    entry = (int(scores[r]), -ids[r])
                    if len(best) < k:
                        heapq.heappush(best, entry)
                    else:
                        heapq.heappushpop(best, entry)
        return leaves
