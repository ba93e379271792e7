"""Approximate nearest neighbours by inner product: collision-counting hashing.

Candidates get one more component that makes them all equally long, so that a
greater inner product with a query is a smaller distance.  Every candidate is
projected on a set of directions, and each direction keeps its projections
sorted.  A query opens a window around its own projection in every array and
widens all windows step by step; the arrays are never hashed anew.  Two vectors
collide where one lies in the other's window, and near ones collide often:
candidates that collide on enough directions are verified by their true inner
product.

A query is done once its windows are so wide that a vector as near as its k-th
best hit would have been verified with a probability of at least ``RECALL``.
"""

from __future__ import annotations

from math import comb
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velolake.llm.vectors import finite, search_in_blocks

DIRECTIONS = 64
COLLISIONS = 45
RECALL = 0.9

# The first windows reach this share of the distance at which vectors are unrelated, and grow by this factor.
FIRST_WINDOW = 0.5
WIDEN = 1.2


def window_per_distance(directions: int = DIRECTIONS, collisions: int = COLLISIONS, recall: float = RECALL) -> float:
    """Half the width of windows that make a vector at distance 1 collide ``collisions`` times with probability ``recall``."""
    low, high = 0.0, 1.0
    for _ in range(50):
        p = (low + high) / 2
        enough = sum(comb(directions, n) * p**n * (1 - p) ** (directions - n) for n in range(collisions, directions + 1))
        low, high = (low, p) if enough >= recall else (p, high)
    return NormalDist().inv_cdf((1 + high) / 2)


class CollisionIndex:
    """Sorted projections of some candidates; ``verified`` counts the inner products computed."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, seed: int = 11) -> None:
        self.ids, self.vectors, self.verified = ids, vectors, 0
        squares = np.einsum("ij,ij->i", vectors, vectors)
        self.length = float(np.sqrt(squares.max(initial=0)))
        rng, width = np.random.default_rng(seed), vectors.shape[1] + 1
        # Perpendicular directions tell more than independent ones; their scale gives projections a distance's size.
        turns = [np.linalg.qr(rng.normal(size=(width, width)))[0] for _ in range(-(-DIRECTIONS // width))]
        self.directions = np.concatenate(turns, 1)[:, :DIRECTIONS] * np.sqrt(width)
        missing = np.sqrt(np.maximum(self.length**2 - squares, 0))
        values = (vectors @ self.directions[:-1] + missing[:, None] * self.directions[-1]).T
        self.order = np.argsort(values, axis=1)
        self.sorted = np.take_along_axis(values, self.order, 1)
        self.per_distance = window_per_distance()

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the ``k`` best candidates found, but for the query's own id."""
        n, stretch = len(self.ids), self.length / (np.sqrt(query @ query) or 1)
        centres = stretch * query @ self.directions[:-1]
        collisions, open_ = np.zeros(n, "i8"), self.ids != query_id
        low = high = [int(np.searchsorted(s, c)) for s, c in zip(self.sorted, centres)]
        ids, scores = np.empty(0, "i8"), np.empty(0)
        reach = FIRST_WINDOW * self.length * np.sqrt(2)
        while open_.any():
            wider_low = [int(np.searchsorted(s, c - reach)) for s, c in zip(self.sorted, centres)]
            wider_high = [int(np.searchsorted(s, c + reach, "right")) for s, c in zip(self.sorted, centres)]
            edges = zip(self.order, wider_low, low, high, wider_high)
            collisions += np.bincount(np.concatenate([part for o, a, b, c, d in edges for part in (o[a:b], o[c:d])]), minlength=n)
            low, high = wider_low, wider_high
            new = np.flatnonzero(open_ & (collisions >= COLLISIONS))
            if len(new):
                open_[new] = False
                self.verified += len(new)
                # Sums each row by itself, so that equal vectors have equal scores.
                found = np.einsum("ij,j->i", self.vectors[new], query)
                ids, scores = np.concatenate([ids, self.ids[new]]), np.concatenate([scores, found])
                best = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[best], scores[best]
            farthest = np.inf
            if len(ids) == k:
                farthest = np.sqrt(max(0.0, 2 * self.length * (self.length - stretch / self.length * scores[-1])))
            if reach >= self.per_distance * farthest:
                break
            reach = min(WIDEN * reach, self.per_distance * farthest)
        return ids, scores


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """query_id, rank, vec_id and score: about the ``k`` greatest inner products of every query.

    Both tables have vec_id and vector, an array of numbers.  Rows without
    vec_id and vectors that are NULL, have only zeros, or hold NULL or
    non-finite components take no part; shorter vectors count as if they ended
    in zeros.  A query's own vec_id is no candidate, ties go to the smaller
    vec_id, and a query with fewer candidates than ``k`` gets them all.  Scores
    are exact; at least ``RECALL`` of the true ``k`` are expected among the hits.
    """

    def search(query_ids: np.ndarray, asked: np.ndarray, ids: np.ndarray, offered: np.ndarray) -> pa.Table:
        index = CollisionIndex(ids, offered)
        found = [index.search(i, q, k) for i, q in zip(query_ids, asked)]
        names, scores = (np.concatenate(some) for some in zip(*found))
        return pa.table({"query_id": np.repeat(query_ids, [len(i) for i, _ in found]), "vec_id": names, "score": scores})

    def useful(vector: Column) -> Column:
        return finite(vector) & F.exists(vector, lambda x: x != 0)

    named = [t.select("vec_id", "vector").filter(F.col("vec_id").isNotNull() & useful(F.col("vector"))) for t in (vectors, queries)]
    return search_in_blocks(named[0], named[1].dropDuplicates(["vec_id"]), k, search)
