"""Document fingerprints that estimate overlap: threshold-scaled sketches.

A sketch keeps every shingle hash below a fixed fraction of the hash range.
The same shingle is therefore kept in every document or in none, and sketches
of very unequal documents can be compared.  A text whose hashes all lie above
the threshold keeps its least one as a stand-in, which tells it from other such
texts.  ``unite`` turns the sketches of two documents into that of both.

Half of the hashes are kept.  Estimates for short texts stay rough: of two
texts that share n shingles, up to one pair in 2^n seems to share none.

All of it runs as Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velolake.operators.sequence import with_previous

WORDS = 5
FRACTION = 1 / 2


def _kept(hashes: Column, fraction: float) -> Column:
    """The distinct hashes below the threshold, or the least of all if there are none."""
    threshold = F.lit(-(2**63) + int(fraction * 2**64))
    # Nothing changes by adding the least hash if it lies below the threshold itself.
    kept = F.array_union(F.filter(hashes, lambda h: h < threshold), F.array(F.array_min(hashes)))
    return F.filter(kept, lambda h: h.isNotNull())


def unite(a: Column, b: Column, fraction: float = FRACTION) -> Column:
    """The sketch of all shingles of two documents, from their sketches."""
    return F.sort_array(_kept(F.concat(a, b), fraction))


def sketch(text: Column, words: int = WORDS, fraction: float = FRACTION) -> Column:
    """The kept hashes of the text's shingles of ``words`` words, distinct, in ascending order.

    A text of fewer words is one shingle; one without words has an empty sketch.
    """
    found = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def kept(parts: Column) -> Column:
        last = F.greatest(F.size(parts) - F.lit(words - 1), F.least(F.size(parts), F.lit(1)))
        starts = F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
        hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(parts, i + F.lit(n - 1)) for n in range(words)]))
        return F.transform(F.array(hashes), lambda h: _kept(h, fraction))[0]

    # The one-element arrays give an intermediate result a name, so that it is computed once.
    return F.sort_array(F.transform(F.array(found), kept)[0])


def as_text(hashes: Column) -> Column:
    """A sketch as text: the leading 32 bits of every hash, in base 64."""
    digits = F.transform(hashes, lambda h: F.lpad(F.hex(F.shiftrightunsigned(h, 32)), 8, "0"))
    return F.base64(F.unhex(F.array_join(digits, "")))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of all shingles of two documents that both have; two empty sketches are alike."""
    both = F.size(F.array_intersect(a, b))
    either = F.size(a) + F.size(b) - both
    return F.when(either == 0, F.lit(1.0)).otherwise(both / F.greatest(either, F.lit(1)))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the shorter document's shingles that the longer one has."""
    least = F.least(F.size(a), F.size(b))
    return F.when(least == 0, (F.size(a) == F.size(b)).cast("double")).otherwise(
        F.size(F.array_intersect(a, b)) / F.greatest(least, F.lit(1))
    )


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document (doc_id, text) and an edited version of it, and compare.

    In the edited text the last quarter of the code points gives way to the
    first as many of the next document in ascending doc_id order; after the
    last comes the first.  ``near_edited`` and ``near_next`` compare the
    document with its edited text and with the next document.  NULL texts are
    empty.  Where rows share a doc_id, each is compared with one row of the
    next larger doc_id.  Rows without a doc_id have no place in that order:
    they get their fingerprint, and NULL for all that needs an edited text or
    a next document.
    """
    every = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = every.filter("doc_id is not null")
    ids = texts.select("doc_id", F.lit(0).alias("all")).distinct()
    order = with_previous(ids, "all", ["doc_id"], ["doc_id"])
    last = ids.agg(F.max("doc_id")).first()[0]
    # Each document hands its text to the one before it.  Sketches are made afterwards: they compress worse than text.
    before = order.select("doc_id", F.coalesce("prev_doc_id", F.lit(last)).alias("reader"))
    one_each = Window.partitionBy("reader").orderBy(F.xxhash64("next_text"))
    following = (
        texts.join(before, "doc_id")
        .select("reader", F.col("text").alias("next_text"))
        .withColumn("_nth", F.row_number().over(one_each))
        .filter("_nth = 1")
    )
    n = F.length("text")
    quarter = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - quarter), F.substring("next_text", F.lit(1), quarter))
    pairs = texts.join(following, F.col("doc_id") == F.col("reader")).withColumn("edited", edited)
    pairs = pairs.select("doc_id", "text", "edited", *[sketch(F.col(t)).alias(h) for t, h in (("text", "hashes"), ("edited", "edited_hashes"), ("next_text", "next_hashes"))])
    compared = pairs.select(
        "doc_id",
        n.cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("hashes")).alias("fingerprint"),
        as_text(F.col("edited_hashes")).alias("edited_fingerprint"),
        likeness(F.col("hashes"), F.col("edited_hashes")).alias("near_edited"),
        likeness(F.col("hashes"), F.col("next_hashes")).alias("near_next"),
        containment(F.col("hashes"), F.col("edited_hashes")).alias("contained_edited"),
        containment(F.col("hashes"), F.col("next_hashes")).alias("contained_next"),
    )
    unnamed = every.filter("doc_id is null").select("doc_id", n.cast("long").alias("n_chars"), as_text(sketch(F.col("text"))).alias("fingerprint"))
    return compared.unionByName(unnamed, allowMissingColumns=True)
