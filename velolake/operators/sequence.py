"""Previous-row lookups along a sorted key without a hot task.

``Window.partitionBy(key)`` sends every row of a key to one task, so one key
holding a third of the data would stall the job.  ``with_previous`` instead
range-partitions rows on (key, order): the sampled range bounds split even a
single huge key across many partitions.  Inside each range partition a window
finds each row's predecessor; the first row of a partition takes the last row
of the nearest earlier non-empty partition, found from a per-partition
summary that holds one row per partition (bounded by the partition count,
not by the data).

Range bounds come from sampling, so two evaluations of the same range
partitioning may cut differently.  The partitioned rows are therefore
checkpointed once (to the shared checkpoint folder) and both the window and
the summary read that one copy, which also cuts the lineage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velolake.settings import ensure_checkpoint_dir


def _sort_struct_fields(cols: Sequence[str]) -> list[Column]:
    fields: list[Column] = []
    for i, c in enumerate(cols):
        fields.append(F.col(c).isNull().alias(f"_n{i}"))
        fields.append(F.col(c).alias(f"_v{i}"))
    return fields


def with_previous(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    carry: Sequence[str],
    partitions: int | None = None,
) -> DataFrame:
    """``df`` plus ``prev_<c>`` for each ``c`` in ``carry``: the values of the
    previous row of the same ``key`` in ``order`` (ascending, NULLs last), NULL
    for a key's first row.  ``prev_exists`` tells whether a previous row exists.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism * 2
    sort_cols = [key, *order]
    ordering = [F.col(c).asc_nulls_last() for c in sort_cols]
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(n, *ordering).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)

    within = Window.partitionBy("_pid").orderBy(*ordering)
    tracked = list(dict.fromkeys([key, *carry]))
    local = ranged.select(
        "*",
        F.row_number().over(within).alias("_rn"),
        *[F.lag(c).over(within).alias(f"_lag_{c}") for c in tracked],
    )

    last_row = F.max(
        F.struct(*_sort_struct_fields(sort_cols), *[F.col(c).alias(f"_c_{c}") for c in tracked])
    ).alias("_last")
    summary = ranged.groupBy("_pid").agg(last_row)
    before = summary.select(
        "_pid", F.lag("_last").over(Window.orderBy("_pid")).alias("_before")
    )
    joined = local.join(F.broadcast(before), "_pid", "left")

    first_in_part = F.col("_rn") == 1
    prev = {c: F.when(first_in_part, F.col(f"_before._c_{c}")).otherwise(F.col(f"_lag_{c}")) for c in tracked}
    prev_key = prev[key]
    same_key = prev_key.isNotNull() & (prev_key == F.col(key))
    exists = F.coalesce(same_key, F.lit(False))
    out = joined.select(
        *df.columns,
        exists.alias("prev_exists"),
        *[F.when(exists, prev[c]).alias(f"prev_{c}") for c in carry],
    )
    return out
