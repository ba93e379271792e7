"""Pack tokenised documents into as few fixed-length sequences as best fit finds.

Planning needs only how many pieces there are of each length, a histogram
bounded by the sequence length, so the plan is made on the driver for any
number of documents: best fit runs over counts, longest first, on runs of
equal sequences.  Each piece then takes the planned slot of its rank among the
pieces of its length.  Ranks come from counts per input task, so no task ever
holds all pieces of one length.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velolake.llm.batches import send_few_texts
from velolake.llm.encoding import encoder
from velolake.operators.broadcast import bounded_broadcast
from velolake.settings import fresh_dir

PIECES = (
    "doc_id long, piece int, start long, length long, ids binary, task int, rank long"
)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Slots for ``counts[length]`` pieces of each length, in sequences of ``capacity`` tokens.

    Each slot run (length, first_rank, last_rank, first_sequence, per_sequence,
    offset) holds the pieces of those ranks, ``per_sequence`` side by side in
    each sequence from ``offset`` on.
    """
    runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room: [(first sequence, sequences)]
    rooms: list[int] = []
    slots, opened = [], 0

    def keep(room: int, first: int, many: int) -> None:
        if many and room:
            if not runs[room]:
                insort(rooms, room)
            runs[room].append((first, many))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, many = runs[room].pop()
                if not runs[room]:
                    rooms.pop(at)
            else:
                room, first, many = capacity, opened, -(-left // (capacity // length))
                opened += many
            each = room // length
            full = min(many, left // each)
            if full:
                slots.append((length, rank, rank + full * each - 1, first, each, capacity - room))
                rank, left = rank + full * each, left - full * each
                keep(room - each * length, first, full)
            if full < many and left:
                slots.append((length, rank, rank + left - 1, first + full, left, capacity - room))
                keep(room - left * length, first + full, 1)
                full, left = full + 1, 0
            keep(room, first + full, many - full)
    return slots


def tokenize_pieces(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """The token ids of ``docs`` (doc_id, text) in pieces of at most ``capacity``, saved once.

    Every document gets ``end_id`` at its end; a NULL text is an empty one.  A
    longer document is cut so that only its first piece may be shorter.  ``ids``
    holds little-endian unsigned 32-bit ids, ``start`` the ids before the piece
    in its document.  ``task`` and ``rank`` number the pieces of each length.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[int] = Counter()
        task, end = TaskContext.get().partitionId(), array("I", [end_id]).tobytes()
        rows, held = [], 0
        for batch in batches:
            ids_of = encoder(tokenizer).encode(batch["text"])
            for doc_id, ids in zip(batch["doc_id"], ids_of, strict=True):
                ids += end
                total = len(ids) // 4
                edges = [0, *range(total % capacity or capacity, total + 1, capacity)]
                for piece, (start, stop) in enumerate(zip(edges, edges[1:])):
                    length = stop - start
                    rows.append((None if pd.isna(doc_id) else int(doc_id), piece, start, length, ids[4 * start : 4 * stop], task, seen[length]))
                    seen[length] += 1
                held += total
                if held > 2_000_000:
                    yield pd.DataFrame(rows, columns=names, dtype="object")
                    rows, held = [], 0
        yield pd.DataFrame(rows, columns=names, dtype="object")

    send_few_texts(docs.sparkSession)
    names = [c.split()[0] for c in PIECES.split(", ")]
    folder = fresh_dir(docs.sparkSession, "pieces")
    docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, PIECES).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def place_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` plus ``sequence_id`` and ``offset``, its place there, without ``task`` and ``rank``."""
    spark = pieces.sparkSession
    counted = pieces.groupBy("task", "length").agg(F.count("*").alias("pieces"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counted.select("task", "length", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    # One row per task; the map has an entry for each length that the task's pieces have.
    lengths = F.map_from_entries(F.collect_list(F.struct("length", "before"))).alias("before")
    before = bounded_broadcast(before.groupBy("task").agg(lengths))

    histogram = {r["length"]: r["n"] for r in counted.groupBy("length").agg(F.sum("pieces").alias("n")).collect()}
    plan = plan_sequences(histogram, capacity)
    # The plan's size depends on the capacity alone, not on the number of pieces.
    slots = spark.createDataFrame(plan or [(0, 0, 0, 0, 1, 0)], "slot_length long, first_rank long, last_rank long, first_sequence long, each long, slot_offset long")
    ranked = pieces.join(before, "task").withColumn("_rank", F.col("rank") + F.element_at("before", F.col("length")))
    fits = (F.col("length") == F.col("slot_length")) & F.col("_rank").between(F.col("first_rank"), F.col("last_rank"))
    nth = F.col("_rank") - F.col("first_rank")
    return (
        ranked.join(F.broadcast(slots), fits)
        .withColumn("sequence_id", F.col("first_sequence") + F.floor(nth / F.col("each")))
        .withColumn("offset", F.col("slot_offset") + nth % F.col("each") * F.col("length"))
        .select("doc_id", "piece", "start", "length", "ids", "sequence_id", "offset")
    )


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """Every piece of ``docs`` with its token ids and its place in a sequence.

    Other columns of ``docs`` are left out.  Repeated rows are packed once each.
    """
    return place_pieces(tokenize_pieces(docs, tokenizer, end_id, capacity), capacity)
