"""Align the tokens of two tokenizers over the same texts, and count which ids meet.

A is a byte-level file of the tokenizers library, B a sentencepiece model that
puts a space before a text.  Both cut the text's bytes into tokens.  Offsets
where both end a token cut the tokens into groups; an A and a B token are
linked if their bytes overlap.

How often ids are linked is counted in documents.  Most links join an A id to
the B id of the same bytes.  A map from A ids to such B ids is made once, so
that these links are counted in one vector as long as the vocabulary.  Only
the other pairs go through a shuffle.  The commonest of them, up to a fixed
number, are then looked up in each task; no single one of the rest can hold
many rows when they are joined with their counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velolake.llm.batches import send_few_texts
from velolake.llm.encoding import encoder, token_bytes
from velolake.settings import ensure_checkpoint_dir, fresh_dir

# A pair of ids is one number: the A id, then this many bits for the B id.
B_BITS = 20

# Characters of text that are aligned at once; a longer text is aligned alone.
CHARS_AT_ONCE = 1_000_000

# Pairs whose counts every task holds.
COMMON_PAIRS = 1_000_000

ALIGNED = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, _row long, "
    "_same array<int>, _same_times array<int>, _pairs array<long>, _pair_times array<int>"
)


class TokenAligner:
    """Two tokenizers with the bytes of all their tokens."""

    def __init__(self, a_file: str, b_file: str) -> None:
        self.a = encoder(a_file, specials_as_text=True)
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_file)
        vocabulary = self.a.tokens()
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = token_bytes(token)
        pieces = [(i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
        self.a_sizes = np.array([len(t) for t in self.a_bytes])
        self.b_sizes = np.array([len(t) for t in self.b_bytes])
        # Where several B ids have the same bytes, texts are made of the last one: byte pieces come first in a model.
        ids_of = {t: i for i, t in enumerate(self.b_bytes)}
        self.same = np.array([ids_of.get(t, -1) for t in self.a_bytes])
        # Every id as text with what may follow it: another id, the B side of its group, the next group.
        self.shown = [f"{i}{mark}" for i in range(max(len(self.a_bytes), len(self.b_bytes))) for mark in ",|;"]

    def _ids(self, texts: list[str | None]) -> tuple[list[list[int]], list[list[int]]]:
        """A and B ids of each text; none unless both give back the bytes of the text after a space."""
        a_ids, b_ids = [], self.b.encode([t or "" for t in texts], num_threads=1)
        for i, text in enumerate(texts):
            ids = self.a.ids(" " + text) if text else []
            whole = (" " + text).encode() if text else b""
            if b"".join(map(self.a_bytes.__getitem__, ids)) != whole or b"".join(map(self.b_bytes.__getitem__, b_ids[i])) != whole:
                ids, b_ids[i] = [], []
            a_ids.append(ids)
        return a_ids, b_ids

    def align(self, texts: list[str | None]) -> dict[str, list | np.ndarray | pa.Array]:
        """Columns with one entry per text: counts, groups as text, and the linked pairs with how often each occurs."""
        a_ids, b_ids = self._ids(texts)
        a_stops, b_stops = (np.cumsum([0, *map(len, ids)]) for ids in (a_ids, b_ids))
        a, b = (np.fromiter((i for ids in some for i in ids), "i8", stops[-1]) for some, stops in ((a_ids, a_stops), (b_ids, b_stops)))
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        ends_a, ends_b = (np.zeros(int(a_ends[-1]) + 1 if len(a) else 1, bool) for _ in "ab")
        ends_a[a_ends], ends_b[b_ends] = True, True
        a_upto, b_upto = np.cumsum(ends_a), np.cumsum(ends_b)
        text_ends = np.concatenate([[0], a_ends])[a_stops]

        # Between two neighbouring ends lies one A token and one B token: a link.
        links = np.flatnonzero(ends_a | ends_b)
        link_a, link_b = a[a_upto[links - 1]], b[b_upto[links - 1]]
        link_stops = np.searchsorted(links, text_ends, "right")
        both = np.flatnonzero(ends_a & ends_b)
        group_stops = np.searchsorted(both, text_ends, "right")

        # The A tokens of each group come before its B tokens.
        a_group, b_group = np.searchsorted(both, a_ends), np.searchsorted(both, b_ends)
        b_before = np.concatenate([[0], b_upto[both]])
        order = np.empty(len(a) + len(b), "i8")
        order[np.arange(len(a)) + b_before[a_group]] = 3 * a + ends_b[a_ends]
        order[np.arange(len(b)) + a_upto[both][b_group]] = 3 * b + 2 * ends_a[b_ends]
        shown, stops = list(map(self.shown.__getitem__, order.tolist())), (a_stops + b_stops).tolist()

        number = np.repeat(np.arange(len(texts)), np.diff(link_stops))
        pairs, times = np.unique(number << 2 * B_BITS | link_a << B_BITS | link_b, return_counts=True)
        number, pairs = pairs >> 2 * B_BITS, pairs & (1 << 2 * B_BITS) - 1
        same = self.same[pairs >> B_BITS] == pairs & (1 << B_BITS) - 1

        def lists(values: np.ndarray, chosen: np.ndarray, kind: pa.DataType) -> pa.Array:
            offsets = np.searchsorted(number[chosen], np.arange(len(texts) + 1)).astype("i4")
            return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values[chosen], kind))

        return {
            "n_a": np.diff(a_stops),
            "n_b": np.diff(b_stops),
            "n_groups": np.diff(group_stops),
            "n_links": np.diff(link_stops),
            "groups": ["".join(shown[i:j])[:-1] for i, j in zip(stops, stops[1:])],
            "_same": lists(pairs >> B_BITS, same, pa.int32()),
            "_same_times": lists(times, same, pa.int32()),
            "_pairs": lists(pairs, ~same, pa.int64()),
            "_pair_times": lists(times, ~same, pa.int32()),
        }


@lru_cache(maxsize=1)
def aligner(a_file: str, b_file: str) -> TokenAligner:
    return TokenAligner(a_file, b_file)


def align_tokens(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Alignment of the two tokenizers over every text of ``docs`` (doc_id, text).

    One row per row of ``docs``, repeated ones included: ``n_a`` and ``n_b``
    tokens, ``n_groups``, ``n_links``, and ``groups`` as text such as
    ``a1,a2|b1;a3|b2,b3`` with A and B ids in order.  Special tokens' strings
    are ordinary text.  Texts that are NULL or empty, or that one of the
    tokenizers does not give back byte for byte, have no tokens.  Other columns
    of ``docs`` are left out.  Columns with a leading underscore are for
    ``with_link_counts``.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, row = aligner(a_file, b_file), TaskContext.get().partitionId() << 33
        for batch in batches:
            doc_ids, texts = batch.column("doc_id"), batch.column("text").to_pylist()
            start, chars = 0, 0
            for i, text in enumerate(texts):
                chars += len(text or "")
                if chars >= CHARS_AT_ONCE or i == len(texts) - 1:
                    columns = found.align(texts[start : i + 1])
                    columns |= {"doc_id": doc_ids[start : i + 1], "_row": np.arange(row, row + i + 1 - start)}
                    yield pa.RecordBatch.from_pydict({n: columns[n] for n in names})
                    row, start, chars = row + i + 1 - start, i + 1, 0

    send_few_texts(docs.sparkSession)
    names = [c.split()[0] for c in ALIGNED.split(", ")]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, ALIGNED)


def _documents_per_same_id(aligned: DataFrame) -> DataFrame:
    """(a, docs): in how many documents an A id is linked to the B id of its bytes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs = np.zeros(0, "i8")
        for batch in batches:
            ids = batch.column("_same").flatten().to_numpy()
            more = np.bincount(ids, minlength=len(docs))
            more[: len(docs)] += docs
            docs = more
        found = np.flatnonzero(docs)
        yield pa.RecordBatch.from_pydict({"a": found, "docs": docs[found]})

    return aligned.select("_same").mapInArrow(count, "a long, docs long").groupBy("a").agg(F.sum("docs").alias("docs"))


def with_link_counts(aligned: DataFrame, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """``aligned``, rows of ``align_tokens``, plus ``count_sum`` and ``n_best``; their other columns stay.

    A link counts as many documents as hold its pair of ids linked.
    ``count_sum`` adds that up over a document's links; ``n_best`` are the
    links whose count no other pair with their A id exceeds.  ``common_pairs``
    bounds the counts that every task holds; it does not change the result.
    """
    spark = aligned.sparkSession
    ensure_checkpoint_dir(spark)
    folder = fresh_dir(spark, "aligned")
    aligned.write.parquet(folder)
    aligned = spark.read.parquet(folder)

    # One row per A id at most, so the vectors are bounded by the vocabulary.
    same = _documents_per_same_id(aligned).toPandas()
    pairs = aligned.select(F.explode("_pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs")).checkpoint()
    a_of_pair = F.shiftright("pair", B_BITS)
    best = pairs.groupBy(a_of_pair.alias("a")).agg(F.max("docs").alias("docs")).toPandas()
    size = int(max([0, *same["a"] + 1, *best["a"] + 1]))
    same_docs, best_docs = np.zeros(size, "i8"), np.zeros(size, "i8")
    same_docs[same["a"]], best_docs[best["a"]] = same["docs"], best["docs"]
    best_docs = np.maximum(same_docs, best_docs)

    # Pairs in at least 2^level documents are few enough to be looked up.
    level = F.floor(F.log2("docs")).cast("int")
    many, lowest = 0, 64
    for n, count in sorted(((r["level"], r["count"]) for r in pairs.groupBy(level.alias("level")).count().collect()), reverse=True):
        many += count
        if many > common_pairs:
            break
        lowest = n
    common = pairs.filter(level >= lowest).toPandas().sort_values("pair")
    shared = spark.sparkContext.broadcast((same_docs, best_docs, common["pair"].to_numpy("i8"), common["docs"].to_numpy("i8")))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        same_docs, best_docs, common, common_docs = shared.value
        for batch in batches:
            rows = np.arange(len(batch))

            def flat(name: str, batch=batch) -> np.ndarray:
                return batch.column(name).flatten().to_numpy().astype("i8")

            def owner(name: str, batch=batch, rows=rows) -> np.ndarray:
                return np.repeat(rows, batch.column(name).value_lengths().to_numpy())

            a, times, row = flat("_same"), flat("_same_times"), owner("_same")
            docs = same_docs[a]
            pair, pair_times, pair_row = flat("_pairs"), flat("_pair_times"), owner("_pairs")
            place = np.searchsorted(common, pair)
            known = place < len(common)
            known[known] = common[place[known]] == pair[known]
            row = np.concatenate([row, pair_row[known]])
            a, times = np.concatenate([a, pair[known] >> B_BITS]), np.concatenate([times, pair_times[known]])
            docs = np.concatenate([docs, common_docs[place[known]]])
            sums, bests = np.zeros(len(batch), "i8"), np.zeros(len(batch), "i8")
            np.add.at(sums, row, docs * times)
            np.add.at(bests, row, times * (docs == best_docs[a]))
            offsets = pa.array(np.searchsorted(pair_row[~known], np.arange(len(batch) + 1)).astype("i4"))
            yield pa.RecordBatch.from_pydict(
                {
                    "_row": batch.column("_row"),
                    "count_sum": sums,
                    "n_best": bests,
                    "_pairs": pa.ListArray.from_arrays(offsets, pa.array(pair[~known])),
                    "_pair_times": pa.ListArray.from_arrays(offsets, pa.array(pair_times[~known])),
                }
            )

    needed = aligned.select("_row", "_same", "_same_times", "_pairs", "_pair_times")
    looked_up = needed.mapInArrow(look_up, "_row long, count_sum long, n_best long, _pairs array<long>, _pair_times array<long>").checkpoint()
    best_of = spark.createDataFrame([(a, int(n)) for a, n in enumerate(best_docs)], "a long, best long")
    rare = looked_up.select("_row", F.explode(F.arrays_zip(F.col("_pairs").alias("pair"), F.col("_pair_times").alias("times"))).alias("link")).select("_row", "link.*")
    rest = (
        rare.join(pairs.filter(level < lowest), "pair")
        .join(F.broadcast(best_of), a_of_pair == F.col("a"))
        .select("_row", (F.col("docs") * F.col("times")).alias("count_sum"), F.when(F.col("docs") == F.col("best"), F.col("times")).otherwise(0).alias("n_best"))
    )
    sums = looked_up.select("_row", "count_sum", "n_best").unionByName(rest).groupBy("_row").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    kept = [c for c in aligned.columns if not c.startswith("_")]
    return aligned.select("_row", *kept).join(sums, "_row").select(*kept, "count_sum", "n_best")
