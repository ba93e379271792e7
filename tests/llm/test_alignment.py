"""Token alignment against a version that compares every pair of tokens."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from velolake.llm import alignment, queries


def files() -> tuple[str, str]:
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def plain_alignments(texts: list[str | None]) -> list[tuple[int, int, int, str, Counter]]:
    """A tokens, B tokens, groups, their text and the links of each text."""
    a, b = Tokenizer.from_file(files()[0]), sentencepiece.SentencePieceProcessor(model_file=files()[1])
    a.encode_special_tokens = True
    found = []
    for text in texts:
        whole = (" " + text).encode() if text else b""
        a_ids = a.encode(" " + text, add_special_tokens=False).ids if text else []
        pieces = [(i, b.id_to_piece(i)) for i in b.encode(text or "")]
        tokens = [(i, bytes(alignment.token_bytes(a.id_to_token(i)))) for i in a_ids], [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]
        if any(b"".join(t for _, t in side) != whole for side in tokens):
            tokens = [], []
        spans = []
        for side in tokens:
            at, spans_of = 0, []
            for i, t in side:
                spans_of.append((at, at + len(t), i))
                at += len(t)
            spans.append(spans_of)
        links = Counter((i, j) for s, e, i in spans[0] for u, v, j in spans[1] if s < v and u < e)
        groups, low = [], 0
        for cut in sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]}):
            groups.append("|".join(",".join(str(i) for _, e, i in side if low < e <= cut) for side in spans))
            low = cut
        found.append((len(spans[0]), len(spans[1]), len(groups), ";".join(groups), links))
    return found


def made_up_texts() -> list[str | None]:
    rng = random.Random(2)
    parts = [*"abc  \n\tXY.,é中😀\x00▁", "<s>", "<unk>", "<|endoftext|>", " the", "ing", " because", " station"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(400)]
    return [None, "", " ", "  a ", *["the same text as ever"] * 100, *texts]


def test_groups_and_counts_equal_those_of_all_pairs(spark):
    texts = made_up_texts()
    plain = plain_alignments(texts)
    docs = Counter(pair for *_, links in plain for pair in links)
    best = Counter()
    for (a, _), n in docs.items():
        best[a] = max(best[a], n)
    table = spark.createDataFrame([(i // 2, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_a string")
    expected = sorted(
        (i // 2, *plain[i][:3], sum(links.values()), sum(n for (a, b), n in links.items() if docs[a, b] == best[a]), sum(n * docs[p] for p, n in links.items()), groups)
        for i, (*_, groups, links) in enumerate(plain)
    )
    # With few common pairs most counts are joined, with many they are all looked up.
    for common_pairs in (20, 10**6):
        got = alignment.with_link_counts(alignment.align_tokens(table, *files()), common_pairs)
        assert sorted(map(tuple, got.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups").collect())) == expected


def test_very_long_text_and_empty_table(spark):
    table = spark.createDataFrame([(1, "station " * 300_000), (2, "x" * 50_000), (3, "a")], "doc_id long, text string")
    got = {r["doc_id"]: r for r in alignment.with_link_counts(alignment.align_tokens(table, *files())).collect()}
    assert got[1]["n_a"] == 300_001 and got[2]["n_links"] > 0 and got[3]["n_groups"] == 1
    assert alignment.with_link_counts(alignment.align_tokens(table.limit(0), *files())).count() == 0


def test_job_returns_digests(spark, odd):
    got = queries.aligned_tokens(spark, odd)
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    texts = queries.read_documents(spark, odd).select("doc_id", "text").collect()
    digests = [(r["doc_id"], r["groups_sha256"]) for r in got.collect()]
    some = [r for r in texts if r["text"] is None or len(r["text"]) < 2_000][:60]
    expected = [(r["doc_id"], hashlib.sha256(p[3].encode()).hexdigest() if p[0] else "") for r, p in zip(some, plain_alignments([r["text"] for r in some]))]
    assert len(digests) == len(texts) and set(expected) <= set(digests)
