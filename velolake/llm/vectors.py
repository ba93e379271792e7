"""Helpers for tables of vectors: which take part, as matrices, and searches in blocks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Vector components that a task holds of each side of a search.
BLOCK_COMPONENTS = 2**22

# The columns that a search of one block returns.
HITS = "query_id long, vec_id long, score double"


def finite(vector: Column) -> Column:
    """Whether a vector is there and has neither NULL nor non-finite components."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(whole, F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Arrays of numbers as rows of doubles, ``width`` wide or as the longest; shorter ones end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    width = max([width, *sizes[:1], sizes.max(initial=0)])
    values = column.flatten().to_numpy(zero_copy_only=False).astype("f8")
    if len(values) == len(sizes) * width:
        return values.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = values
    return out


def search_in_blocks(
    vectors: DataFrame, queries: DataFrame, k: int, search: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], pa.Table]
) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` best hits of every query.

    ``search`` gets ids and vectors of some queries and some candidates and
    returns a table of their best hits (``HITS``).  Both tables, each with
    vec_id and vector, are dealt into blocks of bounded size, and every block
    of queries meets every block of candidates in a shuffle.  So neither the
    plan nor any task grows with the tables.  The greater score ranks first,
    then the smaller vec_id.
    """
    spark = vectors.sparkSession
    figures = F.count("*").alias("rows"), F.coalesce(F.max(F.size("vector")), F.lit(0)).alias("width")
    n, width = vectors.agg(*figures).first()
    asked, asked_width = queries.agg(*figures).first()
    width = max(1, width, asked_width)
    rows = max(1, BLOCK_COMPONENTS // width)
    blocks = max(1, -(-n // rows))
    # Small tables still give work to every core.
    query_blocks = max(1, -(-asked // rows), min(-(-spark.sparkContext.defaultParallelism // blocks), asked // 64))

    def dealt(table: DataFrame, own: str, of: int, other: str, others: int) -> DataFrame:
        some = F.pmod(F.xxhash64("vec_id"), F.lit(of)).cast("int").alias(own)
        return table.select("vec_id", "vector", some, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    def meet(key: tuple, asked: pa.Table, offered: pa.Table) -> pa.Table:
        if not len(asked) or not len(offered):
            return pa.Table.from_pydict({"query_id": [], "vec_id": [], "score": []}, pa.schema([("query_id", "i8"), ("vec_id", "i8"), ("score", "f8")]))
        return search(asked["vec_id"].to_numpy(), matrix(asked["vector"], width), offered["vec_id"].to_numpy(), matrix(offered["vector"], width))

    left = dealt(queries, "_q", query_blocks, "_c", blocks).groupBy("_q", "_c")
    right = dealt(vectors, "_c", blocks, "_q", query_blocks).groupBy("_q", "_c")
    hits = left.cogroup(right).applyInArrow(meet, HITS)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
