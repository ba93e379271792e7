"""Broadcast a join side only when its size is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velolake.settings import MAX_BROADCAST_BYTES, ensure_checkpoint_dir


def bounded_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``df``, saved once and marked for broadcast if its rows take at most ``max_bytes``.

    The side is saved with ``checkpoint()`` to the shared checkpoint folder and
    measured there, so a side derived from a large input is computed once
    whether it turns out small or not, and nothing stays cached.  A larger side
    is left to Spark's shuffle join and adaptive execution.
    """
    ensure_checkpoint_dir(df.sparkSession)
    saved = df.checkpoint(eager=True)
    size = saved.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return F.broadcast(saved) if (size or 0) <= max_bytes else saved
