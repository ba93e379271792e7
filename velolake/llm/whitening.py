"""Whiten vectors: shifted CholeskyQR over a distributed table.

The centred vectors X are never gathered.  Each pass adds up the Gram matrix
of the rows as they stand, takes its Cholesky factor R and, in the next pass,
solves every row against R, which makes the rows' columns perpendicular to
each other to ever higher precision.  The first Gram matrix gets a small shift
so that its factor exists however unlike the directions are.  After three
passes X = Q R with R the product of the factors, and the singular value
decomposition of R alone gives the principal components and their spread.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velolake.llm.vectors import matrix

PASSES = 3

# Directions in which vectors spread less than this, relative to the widest one, count as flat: they can't be whitened.
FLAT = 1e-12


@dataclass
class Whitening:
    """Count and sums of the fitted vectors, and their components, one column each, with its variance and share of all."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def scatter(self, vectors: np.ndarray) -> np.ndarray:
        """n x - S of every vector x, exact."""
        return self.n * vectors.astype("i8") - self.sums

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        return self.scatter(vectors) / max(1, self.n) @ self.components / np.sqrt(self.variances)


def _of_width(vectors: DataFrame, width: int) -> DataFrame:
    return vectors.filter((F.size("vector") == width) & ~F.exists("vector", lambda x: x.isNull()))


def _gram(vectors: DataFrame, width: int, rows_of: Callable[[np.ndarray], np.ndarray], columns: int) -> np.ndarray:
    """The Gram matrix of ``rows_of`` of all vectors, summed by Spark entry by entry."""
    upper = np.triu_indices(columns)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((columns, columns))
        for batch in batches:
            rows = rows_of(matrix(batch.column("vector"), width))
            total += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"i": upper[0], "j": upper[1], "value": total[upper]})

    parts = vectors.select("vector").mapInArrow(add_up, "i long, j long, value double")
    # One row per pair of dimensions, however many vectors there are.
    entries = parts.groupBy("i", "j").agg(F.sum("value").alias("value")).toPandas()
    gram = np.zeros((columns, columns))
    gram[entries["i"], entries["j"]] = gram[entries["j"], entries["i"]] = entries["value"]
    return gram


def fit(vectors: DataFrame, components: int = 32) -> Whitening:
    """Learn to whiten ``vectors`` (vector: array of whole numbers) along its widest ``components`` directions.

    Vectors that are NULL or hold NULL take no part, nor do those of another
    length than most have (the greater length on a tie).  Flat directions
    give no component, so there may be fewer than asked for, and none for an
    empty table or equal vectors.  Every pass reads ``vectors`` again.
    """
    widths = vectors.filter("vector is not null").groupBy(F.size("vector").alias("width")).count()
    width = next((r["width"] for r in widths.orderBy(F.desc("count"), F.desc("width")).limit(1).collect()), 0)
    vectors = _of_width(vectors, width)
    n = vectors.count()
    sums = np.zeros(width, "i8")
    for r in vectors.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col").alias("sum")).collect():
        sums[r["pos"]] = r["sum"]
    model = Whitening(n, sums, np.zeros((width, 0)), np.zeros(0), np.zeros(0))

    factors: list[np.ndarray] = []
    for _ in range(PASSES if n and width else 0):

        def solved(rows: np.ndarray, factors: tuple = tuple(factors)) -> np.ndarray:
            rows = (model.scatter(rows) / n).T
            for factor in factors:
                rows = np.linalg.solve(factor.T, rows)
            return rows.T

        gram = _gram(vectors, width, solved, width)
        if not np.trace(gram):
            return model
        rounding = 11 * (width * (width + 1) + (0 if factors else n * width)) * np.finfo("f8").eps
        factors.append(np.linalg.cholesky(gram + rounding * np.linalg.norm(gram, 2) * np.eye(width)).T)
    if not factors:
        return model

    _, spread, turned = np.linalg.svd(np.linalg.multi_dot([*reversed(factors), np.eye(width)]))
    kept = np.flatnonzero(spread > FLAT * spread[0])[:components]
    model.components, model.variances = turned[kept].T, spread[kept] ** 2 / n
    model.explained = model.variances / (spread**2 / n).sum()
    covariance = _gram(vectors, width, model.whiten, len(kept)) / n
    model.identity_error = float(np.abs(covariance - np.eye(len(kept))).max())
    return model


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """vec_id, deviation and whitened, one entry per component, of the vectors that ``fit`` takes.

    ``deviation`` is the exact sum over all dimensions of (n x - S)^2, where S
    are the sums of the n fitted vectors.  Other columns are left out.
    """
    width = len(model.sums)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column("vector"), width)
            apart = model.scatter(rows)
            if np.abs(apart).max(initial=0) < np.sqrt(2**62 / max(1, width)):
                deviation = (apart**2).sum(1).tolist()
            else:
                deviation = (apart.astype(object) ** 2).sum(1)
            white = model.whiten(rows)
            offsets = pa.array(np.arange(len(rows) + 1, dtype="i4") * white.shape[1])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id"),
                    pa.array([Decimal(d) for d in deviation], pa.decimal128(38, 0)),
                    pa.ListArray.from_arrays(offsets, pa.array(white.ravel())),
                ],
                ["vec_id", "deviation", "whitened"],
            )

    rows = _of_width(vectors, width).select(F.col("vec_id").cast("long"), "vector")
    return rows.mapInArrow(apply, "vec_id long, deviation decimal(38,0), whitened array<double>")
