"""PageRank of docking stations in the network of journeys between them.

Journeys are first aggregated into weighted edges (one row per station pair,
combined map-side), so every iteration works on the edge list, whose size is
bounded by the station pairs and not by the journey volume.  Each iteration
is one Spark job: the rank vector (one row per station, broadcast behind the
row count measured once) is joined to the edges, contributions are summed per
target and the mass of dangling stations is spread evenly.  The job collects
only two numbers per iteration -- the dangling mass and the change -- and cuts
the lineage with ``checkpoint()`` to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velolake.settings import MAX_BROADCAST_BYTES, ensure_checkpoint_dir

DAMPING = 0.85
# A station and its rank as broadcast, with room for overhead.
BYTES_PER_RANK = 64


def journey_edges(facts: DataFrame) -> DataFrame:
    """(src, dst, w): journeys between different stations, ids non-NULL and non-zero."""
    valid = (
        F.col("start_station_id").isNotNull()
        & F.col("end_station_id").isNotNull()
        & (F.col("start_station_id") != 0)
        & (F.col("end_station_id") != 0)
    )
    return (
        facts.where(valid)
        .groupBy(F.col("start_station_id").alias("src"), F.col("end_station_id").alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
    )


def station_pagerank(
    facts: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 1e-12,
    max_iterations: int = 300,
    checkpoint_every: int = 5,
) -> DataFrame:
    """(station_id, rank) at the fixed point; ranks sum to 1."""
    spark = facts.sparkSession
    ensure_checkpoint_dir(spark)
    pairs = journey_edges(facts).checkpoint(eager=True)
    nodes = (
        pairs.select(F.col("src").alias("station_id"))
        .unionByName(pairs.select(F.col("dst").alias("station_id")))
        .distinct()
    )
    edges = pairs.where(F.col("src") != F.col("dst"))
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("_out"))
    transitions = edges.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("_out")).alias("p"))
    info = (
        nodes.join(out_weight, nodes["station_id"] == out_weight["src"], "left")
        .select("station_id", F.col("_out").isNull().alias("dangling"))
        .checkpoint(eager=True)
    )
    transitions = transitions.checkpoint(eager=True)
    n = info.count()
    if n == 0:
        return spark.createDataFrame([], "station_id int, rank double")
    small = n * BYTES_PER_RANK <= MAX_BROADCAST_BYTES

    def bc(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if small else df

    ranks = info.withColumn("rank", F.lit(1.0 / n))
    dangling_mass = float(ranks.agg(F.sum(F.when(F.col("dangling"), F.col("rank")))).first()[0] or 0.0)
    for i in range(1, max_iterations + 1):
        contrib = (
            transitions.join(bc(ranks.select(F.col("station_id").alias("src"), F.col("rank").alias("_r"))), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("_r") * F.col("p")).alias("_in"))
        )
        base = (1.0 - damping) / n + damping * dangling_mass / n
        new = info.join(bc(contrib), info["station_id"] == contrib["dst"], "left").select(
            "station_id", "dangling", (F.lit(base) + damping * F.coalesce(F.col("_in"), F.lit(0.0))).alias("rank")
        )
        new = new.checkpoint(eager=True) if i % checkpoint_every == 0 else new.persist()
        old = ranks.select("station_id", F.col("rank").alias("_old"))
        stats = new.join(bc(old), "station_id").agg(
            F.sum(F.abs(F.col("rank") - F.col("_old"))).alias("delta"),
            F.sum(F.when(F.col("dangling"), F.col("rank"))).alias("dangling"),
        ).first()
        ranks.unpersist()
        ranks = new
        dangling_mass = float(stats["dangling"] or 0.0)
        if stats["delta"] < tolerance:
            break
    else:
        raise RuntimeError(f"ranks still change by {stats['delta']} after {max_iterations} iterations")
    result = ranks.select(F.col("station_id").cast("int"), "rank").checkpoint()
    ranks.unpersist()
    return result
