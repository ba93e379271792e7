"""Connected components of a graph given as edges, found by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velolake.settings import ensure_checkpoint_dir


def component_labels(edges: DataFrame) -> DataFrame:
    """(node, component) of every node on ``edges`` (u, v): the least node that it is connected to.

    Alternates two steps until nothing changes: larger neighbours of a node
    move below its least neighbour, then so do the smaller ones and the node
    itself.  Chains shrink by halves, so the rounds grow with the logarithm
    of a component's width.  Each round's edges are saved with checkpoint().
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.filter("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    mark = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = both.groupBy("u").agg(F.min("v").alias("v")).select("u", F.least("u", "v").alias("m"))
        larger = both.join(nearest, "u").filter("v > u")
        large = larger.select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # Every edge now leads from a larger node to a smaller one.
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        edges = small.select("e.*").filter("u != v").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    roots = edges.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
