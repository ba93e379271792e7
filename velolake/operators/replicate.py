"""Expand (row, multiplicity) pairs back into rows without a hot task.

A row repeated a billion times must not be generated by one task.  Counts are
first cut into chunks of at most ``chunk`` copies; the chunk rows are spread
round-robin over the cluster and only then expanded, so every task generates
at most ``chunk`` copies of any row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def replicate_rows(df: DataFrame, count_col: str, chunk: int = 100_000) -> DataFrame:
    """Each row of ``df`` repeated ``count_col`` times (rows with count <= 0 vanish)."""
    cols = [c for c in df.columns if c != count_col]
    n = F.col(count_col)
    chunks = (
        df.where(n > 0)
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / F.lit(chunk)).cast("long"))))
        .withColumn("_copies", F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * chunk))
    )
    spread = chunks.repartition(chunks.sparkSession.sparkContext.defaultParallelism)
    return spread.withColumn("_i", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies")))).select(*cols)
