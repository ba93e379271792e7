"""Exact top-k by inner product with a pivot table.

Every vector's distances to a fixed set of pivots are computed once.  By the
triangle inequality each pivot gives a lower bound of the distance between a
query and a candidate; the greatest one bounds their inner product from above,
since |q - x|^2 = |q|^2 + |x|^2 - 2 qx.  Candidates are scored in the order of
that bound, and a query is done once the next bound is below its k-th score:
no later candidate can enter, so the result is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velolake.llm.vectors import finite, search_in_blocks

PIVOTS = 48

# Candidates that are bounded at the same time, and scored before the next stopping test.
CANDIDATES_AT_ONCE = 4_096
SCORED_AT_ONCE = 256


def whole_numbers(vector: Column, scale: int = 1024) -> Column:
    """floor(scale * x) of every component; NULL where the vector or a component is NULL or not finite."""
    return F.when(finite(vector), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


class PivotSearch:
    """Keeps the ``k`` best candidates of every query while candidates pass by."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, pivots: np.ndarray, k: int) -> None:
        self.ids, self.queries, self.pivots, self.k = ids, queries, pivots, k
        self.to_pivots = _distances(queries, pivots)
        self.norms = (queries**2).sum(1)
        self.best = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), np.iinfo("i8").max)

    def offer(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Score those of the candidates whose bound reaches a query's k-th score."""
        table, norms = _distances(vectors, self.pivots), (vectors**2).sum(1)
        for q in range(len(self.ids)):
            apart = np.abs(table - self.to_pivots[q]).max(1)
            # The small allowance covers rounding in the distances.
            bounds = (self.norms[q] + norms - apart**2) / 2 * (1 + 1e-9) + 1 + 1e-6 * (self.norms[q] + norms)
            likely = np.flatnonzero(bounds >= self.best[q, -1])
            likely = likely[np.argsort(-bounds[likely], kind="stable")]
            for start in range(0, len(likely), SCORED_AT_ONCE):
                part = likely[start : start + SCORED_AT_ONCE]
                if bounds[part[0]] < self.best[q, -1]:
                    break
                part = part[ids[part] != self.ids[q]]
                scores = np.concatenate([self.best[q], vectors[part] @ self.queries[q]])
                names = np.concatenate([self.found[q], ids[part]])
                top = np.lexsort((names, -scores))[: self.k]
                self.best[q], self.found[q] = scores[top], names[top]

    def result(self) -> pa.Table:
        known = np.isfinite(self.best)
        return pa.table({"query_id": np.repeat(self.ids, known.sum(1)), "vec_id": self.found[known], "score": self.best[known]})


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` highest inner products of every query.

    Both tables have vec_id and vector, an array of whole numbers; rows with a
    NULL in either are left out, and shorter vectors count as if they ended in
    zeros.  A query's own vec_id is no candidate, ties go to the smaller
    vec_id, and a query with fewer candidates than ``k`` gets them all.
    Repeated queries are searched once; repeated candidates count once each.

    Blocks of queries meet blocks of candidates in a shuffle.  Each block of
    candidates has pivots of its own.
    """

    def search(query_ids: np.ndarray, asked: np.ndarray, ids: np.ndarray, offered: np.ndarray) -> pa.Table:
        best = PivotSearch(query_ids, asked, offered[:PIVOTS], k)
        for start in range(0, len(ids), CANDIDATES_AT_ONCE):
            best.offer(ids[start : start + CANDIDATES_AT_ONCE], offered[start : start + CANDIDATES_AT_ONCE])
        return best.result()

    named = [t.select("vec_id", "vector").filter("vec_id is not null and vector is not null") for t in (vectors, queries)]
    found = search_in_blocks(named[0], named[1].dropDuplicates(["vec_id"]), k, search)
    return found.withColumn("score", F.col("score").cast("long"))
