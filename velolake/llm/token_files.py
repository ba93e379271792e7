"""Token files with random access: directly addressable codes.

An id is written as a chain of 8-bit chunks, lowest first.  Level 0 holds the
first chunk of every id, and a bitmap tells which ids continue; level 1 holds
the next chunk of those, and so on.  A directory with the number of set bits
before every 512th finds an id's place in the next level, so that any id, or
any range of them, is read without decoding a block.

A file holds whole documents in ascending doc_id order:

    8 bytes   magic
    4 uint64  documents, ids, levels, documents without a doc_id, which come first
    int64     doc_id per document (0 where it has none)
    uint64    ids before each document, and the number of ids
    per level: uint64 chunks, the chunks, the bitmap, the directory (uint64)

All numbers are little-endian.
"""

from __future__ import annotations

import uuid
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velolake.llm.batches import send_few_texts
from velolake.llm.encoding import encoder
from velolake.settings import ensure_checkpoint_dir

MAGIC = b"TOKDAC01"
BLOCK = 512

# A file is closed once it holds this many ids.
IDS_PER_FILE = 2_000_000


def write_codes(doc_ids: list[int | None], ids: list[np.ndarray]) -> bytes:
    """A file of the documents' ids."""
    flat = np.concatenate([*ids, np.empty(0, "<u4")]).astype("<u4")
    starts = np.cumsum([0, *map(len, ids)], dtype="<u8")
    levels = []
    while len(flat) or not levels:
        more = flat > 0xFF
        ones = np.add.reduceat(more, np.arange(0, len(more), BLOCK), dtype="<u8") if len(more) else np.empty(0, "<u8")
        directory = np.concatenate([np.zeros(1, "<u8"), np.cumsum(ones, dtype="<u8")])
        levels += [np.uint64(len(flat)).tobytes(), (flat & 0xFF).astype("u1").tobytes(), np.packbits(more).tobytes(), directory.tobytes()]
        flat = flat[more] >> 8
    head = np.array([len(ids), starts[-1], len(levels) // 4, sum(d is None for d in doc_ids)], "<u8")
    return b"".join([MAGIC, head.tobytes(), np.array([d or 0 for d in doc_ids], "<i8").tobytes(), starts.tobytes(), *levels])


class TokenFile:
    """Reads any id, range or document of a file's bytes."""

    def __init__(self, data: bytes) -> None:
        if data[:8] != MAGIC:
            raise ValueError("not a token file")
        self._data, self._at = data, 8
        documents, self.n_ids, levels, unnamed = map(int, self._take("<u8", 4))
        names = self._take("<i8", documents).tolist()
        self.doc_ids: list[int | None] = [None] * unnamed + names[unnamed:]
        self.starts = self._take("<u8", documents + 1).astype("i8")
        self._levels = []
        for _ in range(levels):
            n = int(self._take("<u8", 1)[0])
            self._levels.append((self._take("u1", n), self._take("u1", -(-n // 8)), self._take("<u8", -(-n // BLOCK) + 1)))

    def _take(self, kind: str, n: int) -> np.ndarray:
        found = np.frombuffer(self._data, kind, n, self._at)
        self._at += found.nbytes
        return found

    def _continued_before(self, level: int, place: int) -> int:
        """Ids among the level's first ``place`` that go on in the next level."""
        _, bits, directory = self._levels[level]
        block = place // BLOCK
        inside = np.unpackbits(bits[block * BLOCK // 8 : -(-place // 8)], count=place - block * BLOCK)
        return int(directory[block]) + int(inside.sum())

    def ids(self, first: int, stop: int) -> np.ndarray:
        """The ids at places ``first`` to ``stop - 1`` of the file."""
        return self._chunks(0, first, stop)

    def _chunks(self, level: int, first: int, stop: int) -> np.ndarray:
        chunks, bits, _ = self._levels[level]
        out = chunks[first:stop].astype("<u4")
        more = np.unpackbits(bits[first // 8 : -(-stop // 8)])[first % 8 :][: stop - first].astype(bool)
        if more.any():
            start = self._continued_before(level, first)
            out[more] |= self._chunks(level + 1, start, start + int(more.sum())) << 8
        return out

    def document(self, place: int) -> np.ndarray:
        """The ids of the file's document number ``place``."""
        return self.ids(self.starts[place], self.starts[place + 1])


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1) -> DataFrame:
    """Write the ids of ``docs`` (doc_id, text) to files in ``folder``; return the list of files.

    Documents run in ascending doc_id order through the files, and the files
    in the order of (part, seq); those without a doc_id come first, repeated
    rows one after another.  A NULL text is an empty one.  ``end_id`` follows
    every document.  Every attempt of a task writes files of its own, and only
    those of the attempt that succeeded are listed; an empty table lists none.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        part, attempt, seq = TaskContext.get().partitionId(), uuid.uuid4().hex[:12], 0
        doc_ids, ids, held, end = [], [], 0, array("I", [end_id]).tobytes()

        def close() -> pd.DataFrame:
            name = f"tokens-{part:06d}-{seq:06d}-{attempt}.dac"
            with store.open_output_stream(f"{path}/{name}") as out:
                out.write(write_codes(doc_ids, ids))
            return pd.DataFrame({"part": [part], "seq": [seq], "file": [name], "n_ids": [held]})

        for batch in batches:
            for doc_id, got in zip(batch["doc_id"], encoder(tokenizer).encode(batch["text"]), strict=True):
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                ids.append(np.frombuffer(got + end, "<u4"))
                held += len(ids[-1])
                if held >= IDS_PER_FILE:
                    yield close()
                    doc_ids, ids, held, seq = [], [], 0, seq + 1
        if ids:
            yield close()

    send_few_texts(docs.sparkSession)
    ensure_checkpoint_dir(docs.sparkSession)
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInPandas(write, "part int, seq int, file string, n_ids long").checkpoint()


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Per document of the listed files: doc_id, start (ids of all documents before it), ids."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, before in zip(batch["file"], batch["before"], strict=True):
                with store.open_input_file(f"{path}/{name}") as source:
                    tokens = TokenFile(source.read())
                yield pd.DataFrame(
                    {
                        "doc_id": pd.array(tokens.doc_ids, dtype="Int64"),
                        "start": tokens.starts[:-1] + before,
                        "ids": [tokens.document(i).tobytes() for i in range(len(tokens.doc_ids))],
                    }
                )

    # One row per file: their running total is small enough for one task.
    earlier = Window.orderBy("part", "seq").rowsBetween(Window.unboundedPreceding, -1)
    listed = files.withColumn("before", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)))
    spread = listed.select("file", "before").repartition(max(1, files.count()))
    return spread.mapInPandas(read, "doc_id long, start long, ids binary")
