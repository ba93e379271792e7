"""Near-duplicate documents by 64-bit SimHash fingerprints and BK-trees.

Two fingerprints are linked if they differ in few bits.  If 64 bits are cut
into one block more than the allowed difference, linked fingerprints agree on
at least one block, so every link lies inside some bucket of fingerprints with
a common block.  Each bucket is indexed by BK-trees, whose children are keyed
by their Hamming distance to the parent, and a search follows only edges
within the radius.  Trees travel with their buckets through the shuffle
instead of being broadcast, since all of them together grow with the corpus.

A bucket with too many fingerprints for one tree is cut again: the bits that
its members need not share are divided into blocks in turn, until buckets are
small or so few bits are left that they cannot be large.

A bucket yields just enough links to connect what belongs together, so a
large group of near copies does not turn into all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from velolake.llm.batches import send_few_texts
from velolake.llm.components import component_labels
from velolake.settings import ensure_checkpoint_dir

HASH_SEED = 42

# Shingle hashes whose bits are counted at once.
HASHES_AT_ONCE = 65_536

# Fingerprints that a bucket may hold before it is cut again.
TREE_SIZE = 2_000


def fingerprint(text: bytes | None, words: int = 3) -> int:
    """SimHash of the text's shingles of ``words`` words, repeats included.

    A-Z count as lower case and words end at ASCII white space.  A text of
    fewer words is one shingle; one without words gives 0.
    """
    found = (text or b"").lower().split()
    if not found:
        return 0
    tails = [found[i:] for i in range(min(words, len(found)))]
    hashes = (xxh64_intdigest(s, HASH_SEED) for s in map(b" ".join, zip(*tails)))
    ones, total = np.zeros(64, "i8"), 0
    while part := list(islice(hashes, HASHES_AT_ONCE)):
        bits = np.unpackbits(np.array(part, "<u8").view("u1").reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype="i8")
        total += len(part)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every row of ``docs`` (doc_id, text); the 64 bits as a signed long."""

    send_few_texts(docs.sparkSession)
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], "u8").view("i8"))

    return docs.select("doc_id", simhash(F.col("text").cast("binary")).alias("fingerprint"))


class BKTree:
    """Fingerprints by Hamming distance: ``children`` are keyed by their distance to the node."""

    def __init__(self, value: int) -> None:
        self.value, self.children = value, {}

    def add(self, value: int) -> None:
        node = self
        while (distance := (node.value ^ value).bit_count()) and distance in node.children:
            node = node.children[distance]
        if distance:
            node.children[distance] = BKTree(value)

    def within(self, value: int, radius: int) -> Iterator[int]:
        """All values at most ``radius`` bits from ``value``."""
        open_nodes = [self]
        while open_nodes:
            node = open_nodes.pop()
            distance = (node.value ^ value).bit_count()
            if distance <= radius:
                yield node.value
            for edge, child in node.children.items():
                if distance - radius <= edge <= distance + radius:
                    open_nodes.append(child)


def connecting_links(values: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links within ``radius`` that connect the values as all such links would."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    tree = None
    for value in values:
        parent[value] = value
        if tree is None:
            tree = BKTree(value)
            continue
        for near in tree.within(value, radius):
            a, b = root(near), root(value)
            if a != b:
                parent[a] = b
                yield near, value
        tree.add(value)


def _cut(mask: int, blocks: int) -> list[int]:
    """``mask`` with each of ``blocks`` equal parts of its free bits added."""
    free = [i for i in range(64) if not mask >> i & 1]
    edges = [len(free) * i // blocks for i in range(blocks + 1)]
    return [mask | sum(1 << i for i in free[a:b]) for a, b in zip(edges, edges[1:])]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _masked(masks: dict[int, list[int]]) -> Column:
    """Each fingerprint under the masks that follow the one it has."""
    following = F.create_map(*[F.lit(x) for m, cut in masks.items() for x in (_signed(m), F.array(*[F.lit(_signed(c)) for c in cut]))])
    return F.explode(following[F.col("mask")])


def near_links(values: DataFrame, radius: int = 3, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links (u, v) between distinct ``fingerprint`` values that connect all within ``radius`` bits."""
    ensure_checkpoint_dir(values.sparkSession)

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A bucket's rows follow one another but may be spread over batches.
        key, held = None, []

        def links() -> list[tuple[int, int]]:
            return [(_signed(a), _signed(b)) for a, b in connecting_links(held, radius)] if len(held) > 1 else []

        for batch in batches:
            out = []
            for mask, bits, value in zip(batch["mask"].tolist(), batch["bits"].tolist(), batch["fingerprint"].tolist()):
                if (mask, bits) != key:
                    out += links()
                    key, held = (mask, bits), []
                held.append(value & 0xFFFFFFFFFFFFFFFF)
            yield pd.DataFrame(out, columns=["u", "v"], dtype="i8")
        yield pd.DataFrame(links(), columns=["u", "v"], dtype="i8")

    masks, found = [0], None
    rows = values.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    while True:
        cut = {m: _cut(m, radius + 1) for m in masks}
        rows = rows.select("fingerprint", _masked(cut).alias("mask"))
        if found is not None:
            rows = rows.distinct()  # two ways of cutting can lead to the same mask
        rows = rows.withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("mask")))
        masks = sorted({c for some in cut.values() for c in some})
        sizes = rows.groupBy("mask", "bits").agg(F.count("*").alias("size")).filter(F.col("size") > 1)
        # Buckets of one have no links; with 12 free bits left a bucket holds 4,096 values at most.
        last = min(64 - m.bit_count() for m in masks) <= 12
        small = sizes if last else sizes.filter(F.col("size") <= tree_size)
        bucketed = rows.join(small, ["mask", "bits"]).repartition("mask", "bits").sortWithinPartitions("mask", "bits", "fingerprint")
        links = bucketed.select("mask", "bits", "fingerprint").mapInPandas(link, "u long, v long")
        found = links if found is None else found.unionByName(links)
        if last:
            return found
        large = rows.join(sizes.filter(F.col("size") > tree_size), ["mask", "bits"]).select("fingerprint", "mask").checkpoint()
        if large.isEmpty():
            return found
        rows = large


def near_duplicates(docs: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """doc_id, fingerprint (signed long) and component_id of every row of ``docs`` (doc_id, text).

    ``component_id`` is the least doc_id reachable over fingerprints at most
    ``radius`` bits apart, equal ones included.  Texts without words have the
    fingerprint 0 and are linked like any other, NULL texts too.  Rows without
    a doc_id get the component of their fingerprint; it is NULL if no linked
    row has a doc_id.  Repeated rows are kept.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = fingerprints(docs, words).checkpoint()
    values = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    labels = component_labels(near_links(values.select("fingerprint"), radius))
    classes = values.join(labels, F.col("fingerprint") == F.col("node"), "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    named = classes.join(least, "component").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_each(docs: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with only one row of every near-duplicate group.

    The row of least doc_id stays, one without a doc_id only if no other has
    one; a hash of the row decides between equal doc_ids.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns]
    # Hashes pass over NULLs, so where they are is hashed too.
    content = F.xxhash64(*columns, *[c.isNull() for c in columns])
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), content.alias("content"))
    found = near_duplicates(docs.select(key.alias("doc_id"), "text"), words, radius)
    kept = found.filter("doc_id = component_id").select(F.col("doc_id").alias("_key")).distinct()
    # Exact repeats share a key; they are dropped before the shuffle, so that many of them make no large task.
    rows = docs.select(key.alias("_key"), F.struct(*columns).alias("_row")).dropDuplicates(["_key"])
    return rows.join(kept, "_key").select("_row.*")
