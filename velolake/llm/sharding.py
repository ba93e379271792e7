"""Spread documents over shards of near-equal bytes by best-fit-decreasing bin packing.

Groups of equal texts stay together.  Groups are sorted by size, and each
enters the shard whose remaining capacity is the tightest that still holds it,
found in a balanced tree of remaining capacities.

What is packed on the driver has a fixed bound.  A group counts on its own
only if it holds at least a ``PIECES``-th of a shard, of which there can be at
most ``shards * PIECES``; the smaller ones are hashed into as many bundles,
each packed as one.  A group larger than a whole shard cannot stay together in
near-equal shards: it alone is split, by a hash of doc_id, into pieces.
"""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velolake.llm.running_totals import bucket_bits, with_running_total
from velolake.settings import ensure_checkpoint_dir

# Groups and bundles that the plan keeps apart per shard.
PIECES = 512


class _Node:
    __slots__ = ("key", "priority", "left", "right")

    def __init__(self, key: tuple[int, int], priority: float) -> None:
        self.key, self.priority, self.left, self.right = key, priority, None, None


def _split(node: _Node | None, key: tuple[int, int]) -> tuple[_Node | None, _Node | None]:
    """The tree's keys below ``key``, and the others."""
    if node is None:
        return None, None
    if node.key < key:
        node.right, high = _split(node.right, key)
        return node, high
    low, node.left = _split(node.left, key)
    return low, node


def _merge(low: _Node | None, high: _Node | None) -> _Node | None:
    if low is None or high is None:
        return low or high
    if low.priority > high.priority:
        low.right = _merge(low.right, high)
        return low
    high.left = _merge(low, high.left)
    return high


def _pop_first(node: _Node) -> tuple[tuple[int, int], _Node | None]:
    if node.left is None:
        return node.key, node.right
    key, node.left = _pop_first(node.left)
    return key, node


def best_fit_decreasing(sizes: Iterable[tuple[int, object]], capacity: int) -> dict[object, int]:
    """Bin of every (size, item), opening as few bins of ``capacity`` as best fit needs.

    The open bins' (remaining capacity, bin) keys lie in a treap, a search
    tree that random priorities keep balanced.  An item larger than the
    capacity gets a bin of its own.
    """
    priorities = random.Random(0)
    tree, bins, placed = None, 0, {}
    for size, item in sorted(sizes, key=lambda x: (-x[0], str(x[1]))):
        tight, roomy = _split(tree, (size, -1))
        if roomy is None:
            room, chosen, bins = max(capacity, size), bins, bins + 1
        else:
            (room, chosen), roomy = _pop_first(roomy)
        left = (room - size, chosen)
        tree = _merge(tight, roomy)
        low, high = _split(tree, left)
        tree = _merge(_merge(low, _Node(left, priorities.random())), high)
        placed[item] = chosen
    return placed


def pack_evenly(sizes: list[tuple[int, object]], shards: int) -> dict[object, int]:
    """Bins of the smallest capacity at which best fit needs no more than ``shards`` bins."""
    if not sizes:
        return {}
    total, largest = sum(s for s, _ in sizes), max(s for s, _ in sizes)
    low = max(largest, -(-total // shards))
    high = low + largest
    best = best_fit_decreasing(sizes, high)
    while low < high:
        middle = (low + high) // 2
        placed = best_fit_decreasing(sizes, middle)
        if len(set(placed.values())) <= shards:
            best, high = placed, middle
        else:
            low = middle + 1
    return best


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every row of ``docs`` (doc_id, text).

    A row's size is its text's UTF-8 bytes plus one; NULL texts have no bytes
    and go with the empty ones.  Slots run from 0 without gaps in each shard.
    Repeated rows are sharded like any others.  With fewer groups than shards,
    some shards stay empty.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("_text"),
        F.xxhash64("doc_id").alias("_order"),
        # Repeated doc_ids need slots of their own.
        F.monotonically_increasing_id().alias("_tie"),
    ).checkpoint()
    count, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()

    group = F.concat_ws(":", "_text", "text_crc32")
    grain = max(1, -(-total // (shards * PIECES)))
    groups = rows.groupBy("_text", "text_crc32").agg(F.sum("size").alias("bytes"))
    large = {r["item"]: r["bytes"] for r in groups.filter(F.col("bytes") >= grain).select(group.alias("item"), "bytes").collect()}
    split = [item for item, size in large.items() if size * shards > total]

    own = docs.sparkSession.createDataFrame([(item, item in split) for item in large] or [("", False)], "item string, parted boolean")
    bundle = F.concat(F.lit("bundle "), F.pmod("_text", F.lit(shards * PIECES)))
    piece = F.concat_ws(" ", "item", F.pmod(F.xxhash64("_order", F.lit(1)), F.lit(PIECES)))
    unit = F.when(F.col("item").isNull(), bundle).when(F.col("parted"), piece).otherwise(F.col("item"))
    rows = rows.join(F.broadcast(own), group == F.col("item"), "left").withColumn("_unit", unit).drop("item", "parted")

    # At most 3 * shards * PIECES units: large groups, bundles, and PIECES pieces of each of fewer than `shards` split groups.
    units = [(r["bytes"], r["_unit"]) for r in rows.groupBy("_unit").agg(F.sum("size").alias("bytes")).collect()]
    placed = docs.sparkSession.createDataFrame(list(pack_evenly(units, shards).items()) or [("", 0)], "unit string, shard int")
    rows = rows.join(F.broadcast(placed), F.col("_unit") == F.col("unit")).drop("_unit", "unit")
    ranked = with_running_total(rows, "shard", "_order", F.lit(1), "_rank", bucket_bits(count), "_tie")
    return ranked.select("doc_id", "size", "text_crc32", "shard", (F.col("_rank") - 1).cast("long").alias("slot"))
