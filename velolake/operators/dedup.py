"""Keep one deterministic row per key.

``first_per_key`` chooses, for every key value (NULL keys form one group), the
row that sorts first by the given columns, each ascending with NULLs last.
It is an aggregation of ``min(struct(...))``, so Spark combines rows map-side
before the shuffle: a key holding a third of all rows reaches the reducer as
one partial row per map task, never as one giant group.  The choice depends
only on the values, so it is the same under any partitioning or retry.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _sort_fields(order: Sequence[str | Column], descending: Sequence[bool]) -> list[Column]:
    fields: list[Column] = []
    for i, c in enumerate(order):
        col = F.col(c) if isinstance(c, str) else c
        if descending[i]:
            # Largest first: negate numbers' order by sorting on a flipped flag pair.
            fields.append(col.isNull().alias(f"_n{i}"))
            fields.append(F.negative(col).alias(f"_v{i}"))
        else:
            fields.append(col.isNull().alias(f"_n{i}"))
            fields.append(col.alias(f"_v{i}"))
    return fields


def first_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[str | Column],
    descending: Sequence[bool] | None = None,
) -> DataFrame:
    """One row per key: the first by ``order`` (ascending, NULLs last).

    ``descending[i]`` sorts the i-th (numeric) order column largest first
    instead.  Remaining ties are broken by every other column, so equal
    candidates yield the same row every run.  Order columns given by name are
    read back from the sort key itself, so the aggregation buffer carries
    each value once.
    """
    keys = [key] if isinstance(key, str) else list(key)
    descending = list(descending) if descending is not None else [False] * len(order)
    from_order = {
        c: f"_v{i}" for i, c in enumerate(order) if isinstance(c, str) and not descending[i] and c not in keys
    }
    rest = [c for c in df.columns if c not in keys and c not in from_order]
    best = F.min(
        F.struct(
            *_sort_fields(order, descending),
            *[F.col(c).isNull().alias(f"_pn{j}") for j, c in enumerate(rest)],
            *[F.col(c).alias(f"_p{j}") for j, c in enumerate(rest)],
        )
    ).alias("_best")
    fields = {**from_order, **{c: f"_p{j}" for j, c in enumerate(rest)}}
    chosen = df.groupBy(*keys).agg(best)
    return chosen.select(*[F.col(c) if c in keys else F.col(f"_best.{fields[c]}").alias(c) for c in df.columns])
