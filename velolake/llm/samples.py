"""Bounded samples of labelled documents for fitting a model on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Characters of all texts in a sample.
MAX_CHARS = 24_000_000


def labelled_texts(docs: DataFrame, labels: DataFrame, rows: int, max_chars: int = MAX_CHARS) -> list[tuple[str, object]]:
    """(text, label) of at most ``rows`` labelled documents, whole texts, the same ones every time.

    ``labels`` has doc_id and label.  Documents are chosen by a hash of doc_id;
    one that would take the sample beyond ``max_chars`` characters is passed
    over, so a sample of long texts has fewer of them.
    """
    known = labels.select("doc_id", "label").filter("doc_id is not null and label is not null").dropDuplicates(["doc_id"])
    chosen = known.orderBy(F.xxhash64("doc_id", F.lit(7)), "doc_id").limit(rows)
    # At most `rows` rows, so the side is small enough to broadcast.
    found = docs.filter("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    # Repeated doc_ids must not let the sample grow.
    sizes = found.groupBy("doc_id").agg(F.max(F.length("text")).alias("chars")).orderBy(F.xxhash64("doc_id", F.lit(7)), "doc_id")
    taken, total = [], 0
    for r in sizes.collect():
        if total + r["chars"] <= max_chars:
            taken.append(r["doc_id"])
            total += r["chars"]
    some = found.filter(F.col("doc_id").isin(taken)).groupBy("doc_id").agg(F.max(F.struct(F.length("text"), "text", "label")).alias("row"))
    return [(r["text"], r["label"]) for r in some.select("doc_id", "row.text", "row.label").orderBy("doc_id").collect()]
