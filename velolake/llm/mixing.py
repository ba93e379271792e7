"""Mix text sources to target weights by capped water-filling.

Every source gets a share of the wanted words in proportion to its weight.
A source whose share would repeat it more than ``max_epochs`` times is held at
that cap, and what it cannot give goes to the others in proportion to their
weights, until no source is above its cap.  That end state has a closed form:
with sources in ascending order of cap / weight, the held ones come first, and
the words per unit of weight of the rest is the greatest value that any prefix
gives.  One window over the source totals finds it.

Each source is then passed over a whole number of times, plus a seeded sample
of its documents for the fraction left.  The sample takes documents whole, in
the order of a seeded hash, as long as they fit; then the one further document
that brings the source closest to its target, if any does.  The decision is a
threshold per source, so applying it needs no join by document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velolake.llm.running_totals import bucket_bits, with_running_total
from velolake.operators.broadcast import bounded_broadcast
from velolake.settings import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words: runs of anything but ASCII white space. NULL counts 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _place(doc_id: str, seed: int) -> Column:
    """Where a document stands in its source's seeded order."""
    return F.struct(
        F.xxhash64(F.lit(seed), F.col(doc_id)).bitwiseXOR(F.lit(-(2**63))).alias("h"), F.col(doc_id).alias("id")
    )


def source_targets(totals: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """``totals`` (source, source_size) plus ``target``, the words wanted of each source.

    Sources take the weights in turn, in ascending order of their names by
    code point, NULL last.  All targets sum to ``share`` times all sizes, or
    less where every source is at its cap.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = totals.withColumn("_w", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place + 1).cast("int")))
    everything = Window.partitionBy()
    capped = weighted.withColumns(
        {"_cap": F.col("source_size") * float(max_epochs), "_wanted": F.sum("source_size").over(everything) * float(share)}
    )
    by_fill = Window.orderBy(F.col("_cap") / F.col("_w"), F.col("source").asc_nulls_last())
    held = F.coalesce(F.sum("_cap").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("_w").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    filled = capped.withColumn("_level", (F.col("_wanted") - held) / weight_left)
    level = F.max("_level").over(everything)
    return filled.withColumn("target", F.least("_cap", level * F.col("_w"))).select("source", "source_size", "target")


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 17,
) -> tuple[DataFrame, DataFrame]:
    """(sizes, plan) for ``docs`` with columns doc_id, text and source.

    ``sizes`` has doc_id, source and size (words) of every row, saved once.
    ``plan`` has one row per source: its size and target, the whole passes
    over it, and the thresholds that ``copies`` applies.  Rows that share a
    doc_id are taken or left together.  An empty table gives an empty plan.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    wanted = source_targets(totals, weights, share, max_epochs)
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    wanted = bounded_broadcast(
        wanted.withColumn("passes", epochs).withColumn("part", F.col("target") - F.col("passes") * F.col("source_size"))
    )

    hashed = sizes.withColumn("_order", F.xxhash64(F.lit(seed), F.col("doc_id")))
    ranked = with_running_total(hashed, "source", "_order", F.col("size"), "upto", bucket_bits(sizes.count()), "doc_id")
    parts = wanted.select(F.col("source").alias("_source"), "part")
    ranked = ranked.join(parts, F.col("source").eqNullSafe(F.col("_source"))).select(
        "source", "size", "upto", "part", _place("doc_id", seed).alias("place")
    ).checkpoint()
    fits = (F.col("part") > 0) & (F.col("upto") <= F.col("part"))
    cuts = bounded_broadcast(
        ranked.groupBy(F.col("source").alias("_source")).agg(
            F.max(F.when(fits, F.col("place"))).alias("last"),
            F.first("part").cast("double").alias("_part"),
            F.coalesce(F.max(F.when(fits, F.col("upto"))), F.lit(0)).alias("_filled"),
        )
    )
    gap = F.col("_part") - F.col("_filled")
    miss = F.abs(F.col("size") - gap)
    extras = (
        ranked.filter(~fits)
        .join(cuts, F.col("source").eqNullSafe(F.col("_source")))
        .filter(miss < gap)
        .groupBy("source")
        .agg(F.min(F.struct(miss.alias("miss"), "place")).getField("place").alias("extra"))
        .withColumnRenamed("source", "_extra_source")
    )
    plan = (
        wanted.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left")
        .join(extras, F.col("source").eqNullSafe(F.col("_extra_source")), "left")
        .select(F.col("source").alias("plan_source"), "source_size", "target", "passes", "last", "extra", F.lit(seed).alias("seed"))
    )
    return sizes, bounded_broadcast(plan)


def copies(seed: int = 17) -> Column:
    """How often the mix takes a row of documents joined with its source's plan."""
    place = _place("doc_id", seed)
    chosen = F.coalesce(place <= F.col("last"), F.lit(False)) | F.coalesce(place == F.col("extra"), F.lit(False))
    return (F.col("passes") + chosen.cast("long")).cast("int")


def mix(docs: DataFrame, seed: int = 17, **options) -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it, columns unchanged.

    Rows that the mix leaves out are absent.  Texts without words follow their
    source's whole passes and seeded order like any other.
    """
    _, plan = plan_mix(docs, seed=seed, **options)
    rows = docs.select("doc_id", "source", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))
    taken = rows.join(plan, F.col("source").eqNullSafe(F.col("plan_source"))).withColumn("_copies", copies(seed))
    return taken.select("_row", F.explode(F.array_repeat(F.lit(1), F.col("_copies")))).select("_row.*")


def mixed_words(docs: DataFrame, seed: int = 17, **options) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes."""
    sizes, plan = plan_mix(docs, seed=seed, **options)
    joined = sizes.join(plan, F.col("source").eqNullSafe(F.col("plan_source")))
    return joined.select("doc_id", "size", "source_size", "target", (copies(seed) * F.col("size")).alias("taken"))
