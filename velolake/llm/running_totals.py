"""Running totals within groups, without sending a whole group to one task."""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows that one window task should sort, about.
ROWS_PER_BUCKET = 2_000


def bucket_bits(rows: int) -> int:
    """How many leading hash bits split ``rows`` rows into buckets of moderate size."""
    return max(0, ceil(log2(max(1, rows) / ROWS_PER_BUCKET)))


def with_running_total(
    df: DataFrame, group: str, order: str, value: Column, name: str, bits: int, ties: str
) -> DataFrame:
    """``df`` plus ``name``: the sum of ``value`` over the group's rows up to and including this one.

    Rows run in ascending unsigned order of ``order``, a 64-bit hash, then
    ``ties``; equal rows share a total.  The hash's leading ``bits`` bits cut
    every group into buckets: totals of earlier buckets come from a small
    aggregate, and only one bucket at a time is sorted.  A NULL group is a
    group like any other.
    """
    if bits:
        bucket = F.shiftrightunsigned(order, 64 - bits)
    else:
        bucket = F.lit(0).cast("long")
    rows = df.withColumns({"_bucket": bucket, "_value": value})
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        rows.groupBy(group, "_bucket")
        .agg(F.sum("_value").alias("_sum"))
        .select(F.col(group).alias("_g"), F.col("_bucket").alias("_b"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    )
    # Flipping the sign bit turns signed order into unsigned order.
    unsigned = F.col(order).bitwiseXOR(F.lit(-(2**63)))
    upto = F.sum("_value").over(Window.partitionBy(group, "_bucket").orderBy(unsigned, ties))
    inside = rows.withColumn("_inside", upto)
    return (
        inside.join(before, F.col(group).eqNullSafe(F.col("_g")) & (F.col("_bucket") == F.col("_b")))
        .withColumn(name, F.col("_before") + F.col("_inside"))
        .select(*df.columns, name)
    )
