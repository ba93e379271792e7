"""Operators over a small table of documents against plain Python versions of what they promise."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from velolake.llm import mixing, nearest, packing, queries, sharding, simhash, sketches, token_files
from velolake.settings import fresh_dir

SCHEMA = "doc_id long, text string, source string, size string"


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Texts made up for the test: copies, near copies, NULL, empty, long, odd white space; ids with gaps."""
    long = " ".join(f"word{i % 997} and{i % 13}" for i in range(9_000))
    near = [f"the quick brown fox {i} jumps over the lazy dog again and again until it is tired of it all {'x ' * 40}" for i in range(6)]
    texts = [None, "", " \n\t ", "One", "one", "two words", long, long, long + " more", "a b  c\n d", "Ünï code 😀 text", *near, *["same text as ever"] * 9]
    table = [(3 * i + 1, t, ["a", "b", None, "ü"][i % 4], "clash") for i, t in enumerate(texts)]
    return table


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_simhash(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    shingles = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict[int, int], radius: int) -> dict[int, int]:
    found = {}
    for first in sorted(prints):
        if first in found:
            continue
        open_ids = [first]
        while open_ids:
            a = open_ids.pop()
            if a not in found:
                found[a] = first
                open_ids += [b for b in prints if b not in found and (prints[a] ^ prints[b]).bit_count() <= radius]
    return found


def test_near_duplicates_match_all_pairs(docs, rows):
    prints = {r[0]: plain_simhash(r[1]) for r in rows}
    expected = plain_components(prints, 3)
    got = simhash.near_duplicates(docs).collect()
    assert {r["doc_id"]: r["fingerprint"] % 2**64 for r in got} == prints
    assert {r["doc_id"]: r["component_id"] for r in got} == expected
    kept = simhash.keep_one_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(expected.values()))


def test_bucket_with_too_many_fingerprints_is_cut_again(spark):
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2**63, 8)
    flips = [int(c) ^ sum({1 << int(b) for b in rng.integers(0, 63, 4)}) for c in centres for _ in range(30)]
    values = sorted({*map(int, centres), *flips})
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = simhash.near_links(frame, radius=3, tree_size=5)
    got = simhash.component_labels(links).collect()
    labels = {v: v for v in values} | {r["node"]: r["component"] for r in got}
    assert labels == plain_components({v: v for v in values}, 3)


def test_repeated_and_unnamed_rows_stay_defined(spark, empty):
    frame = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (2, "a b c d"), (None, "a b c d"), (None, None)], "doc_id long, text string")
    assert [r["component_id"] for r in simhash.near_duplicates(frame).orderBy("doc_id").collect()].count(1) == 4
    assert sorted(str(r["doc_id"]) for r in simhash.keep_one_each(frame).collect()) == ["1", "None"]
    assert simhash.near_duplicates(empty).count() == 0


def test_one_row_of_every_group_stays_whatever_its_doc_id(spark):
    rows = [(1, "a b c d"), (1, "some other words"), (None, "a b c d"), (None, "p q r s t"), (None, "p q r s t"), (None, "P q r s t")]
    kept = simhash.keep_one_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r["doc_id"]), r["text"].lower()) for r in kept) == [("1", "a b c d"), ("1", "some other words"), ("None", "p q r s t")]


def test_shards_are_even_and_keep_equal_texts_together(docs, rows, empty):
    got = sharding.shard_documents(docs, shards=3).collect()
    text = {r[0]: r[1] or "" for r in rows}
    by_shard = defaultdict(list)
    for r in got:
        assert (r["size"], r["text_crc32"]) == (len(text[r["doc_id"]].encode()) + 1, crc32(text[r["doc_id"]].encode()))
        by_shard[r["shard"]].append(r)
    assert len(got) == len(rows)
    for some in by_shard.values():
        assert sorted(r["slot"] for r in some) == list(range(len(some)))
    short = {(text[r["doc_id"]], r["shard"]) for r in got if r["size"] < 1_000}
    assert len(short) == len({t for t, _ in short})
    assert sharding.shard_documents(empty).count() == 0


def test_best_fit_fills_the_tightest_bin():
    placed = sharding.best_fit_decreasing([(6, "a"), (5, "b"), (4, "c"), (3, "d"), (2, "e")], 10)
    assert placed["a"] == placed["c"] and placed["b"] == placed["d"] == placed["e"]
    rng = np.random.default_rng(2)
    sizes = [(int(s), i) for i, s in enumerate(rng.integers(1, 1_000, 5_000))]
    loads = Counter()
    bins = sharding.pack_evenly(sizes, 8)
    for size, i in sizes:
        loads[bins[i]] += size
    full = [loads[b] for b in set(bins.values())]
    assert len(full) == 8 and max(full) - min(full) < 0.001 * sum(full)


def test_packing_covers_every_token_once(docs, rows, empty):
    path = tokenizer("byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    got = packing.pack_documents(docs, path).collect()
    ids, places = defaultdict(list), defaultdict(list)
    for r in sorted(got, key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] == len(ids[r["doc_id"]])
        ids[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
        assert r["length"] == len(r["ids"]) // 4 and (r["piece"] == 0 or r["length"] == 2048)
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    assert ids == {r[0]: [*plain.encode(r[1] or "", add_special_tokens=False).ids, 0] for r in rows}
    for some in places.values():
        assert [o for o, _ in sorted(some)] == np.cumsum([0, *(n for _, n in sorted(some))])[:-1].tolist()
        assert sum(n for _, n in some) <= 2048
    assert packing.pack_documents(empty, path).count() == 0


def test_plan_needs_no_more_sequences_than_best_fit_one_by_one():
    rng = np.random.default_rng(3)
    lengths = rng.integers(1, 101, 4_000)
    slots = packing.plan_sequences(Counter(lengths.tolist()), 100)
    rooms: list[int] = []
    for n in sorted(lengths.tolist(), reverse=True):
        fits = [r for r in rooms if r >= n]
        if fits:
            rooms.remove(min(fits))
            rooms.append(min(fits) - n)
        else:
            rooms.append(100 - n)
    used, ranks = defaultdict(int), Counter()
    for length, first, last, sequence, each, offset in slots:
        ranks[length] += last - first + 1
        for k in range(last - first + 1):
            used[sequence + k // each] += length
            assert offset + (k % each + 1) * length <= 100
    assert ranks == Counter(lengths.tolist()) and max(used.values()) <= 100
    assert len(used) <= len(rooms)


def test_token_files_give_back_every_id(spark, docs, rows, empty):
    path, folder = tokenizer("word_bpe_49k.json"), fresh_dir(spark, "test-tokens")
    plain, start = Tokenizer.from_file(path), 0
    files = token_files.write_token_files(docs, folder, path)
    got = {r["doc_id"]: r for r in token_files.read_token_files(files, folder).collect()}
    for doc_id, text, *_ in rows:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        assert (got[doc_id]["start"], np.frombuffer(got[doc_id]["ids"], "<u4").tolist()) == (start, ids)
        start += len(ids)
    assert token_files.read_token_files(token_files.write_token_files(empty, folder, path), folder).count() == 0


def test_any_token_of_a_file_can_be_read_alone():
    rng = np.random.default_rng(4)
    ids = (2 ** rng.uniform(0, 32, 5_000)).astype("<u4")
    tokens = token_files.TokenFile(token_files.write_codes([None, 7], [ids[:1_700], ids[1_700:]]))
    assert tokens.doc_ids == [None, 7]
    assert [tokens.ids(i, i + 1)[0] for i in range(0, 5_000, 37)] == ids[::37].tolist()
    assert (tokens.ids(123, 4_321) == ids[123:4_321]).all() and (tokens.document(1) == ids[1_700:]).all()


def water_fill(sizes: dict, weights: list[float], share: float, cap: float) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode("utf-32-be")))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, free, target = share * sum(sizes.values()), set(names), {}
    while free:
        level = left / sum(weight[s] for s in free)
        above = {s for s in free if level * weight[s] > cap * sizes[s]}
        if not above:
            return target | {s: level * weight[s] for s in free}
        target |= {s: cap * sizes[s] for s in above}
        left -= sum(target[s] for s in above)
        free -= above
    return target


def test_mix_meets_its_targets(spark, empty):
    rng = np.random.default_rng(5)
    made = [(i, "w " * int(rng.integers(0, 60)), [None, "b", "a", "ü", "z"][min(4, int(rng.exponential(1.2)))], "x") for i in range(3_000)]
    docs = spark.createDataFrame(made, SCHEMA)
    got = mixing.mixed_words(docs).collect()
    source = {r[0]: r[2] for r in made}
    sizes, taken = Counter(), Counter()
    for r in got:
        sizes[source[r["doc_id"]]] += r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
        assert r["taken"] <= 2 * r["size"]
    expected = water_fill(sizes, [3, 1, 2], 1.5, 2.0)
    for r in got:
        assert r["target"] == pytest.approx(expected[source[r["doc_id"]]])
    for s, target in expected.items():
        assert abs(taken[s] - target) <= 1
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert Counter(r["doc_id"] for r in mixed.collect() if r["text"]) == Counter({r["doc_id"]: r["taken"] // r["size"] for r in got if r["taken"]})
    assert mixing.mix(empty).count() == 0 and mixing.mixed_words(empty).count() == 0


def test_edits_and_sketches(docs, rows, empty):
    got = {r["doc_id"]: r for r in sketches.compare_with_edits(docs).collect()}
    texts = [r[1] or "" for r in rows]
    for i, (doc_id, *_) in enumerate(rows):
        text, following = texts[i], texts[(i + 1) % len(rows)]
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + following[:quarter]
        assert got[doc_id]["n_chars"] == len(text)
        assert got[doc_id]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert got[doc_id]["near_next"] == 1.0 or text != following
    longest = got[rows[6][0]]
    assert longest["near_next"] == 1.0 and 0.4 < longest["near_edited"] < 1.0
    words = texts[6].split()
    exact = {xxh64_intdigest(" ".join(words[i : i + 5]).encode()) for i in range(len(words) - 4)}
    assert 0.5 < len(longest["fingerprint"]) * 3 / 16 / (len(exact) * sketches.FRACTION) < 2
    assert sketches.compare_with_edits(empty).count() == 0


def test_overlap_of_short_texts_is_seen(spark):
    # Word salad made up for the test: 14 words, alone, with a changed end and inside a longer text.
    rng = np.random.default_rng(7)
    made = [rng.integers(0, 10**6, 100).astype(str).tolist() for _ in range(400)]
    texts = spark.createDataFrame([(" ".join(w[:14]), " ".join(w[:11] + w[20:23]), " ".join(w)) for w in made], "short string, changed string, long string")
    short, changed, long = (sketches.sketch(texts[c]) for c in texts.columns)
    got = texts.select(sketches.likeness(short, changed).alias("near"), sketches.containment(short, long).alias("inside")).collect()
    assert sum(r["near"] == 0 for r in got) < 0.03 * len(got)
    assert sum(r["inside"] == 0 for r in got) < 0.01 * len(got)


def test_texts_without_a_doc_id_get_their_fingerprint(spark):
    frame = spark.createDataFrame([(1, "a b c d e f g"), (2, "x"), (None, "a b c d e f g"), (None, None)], "doc_id long, text string")
    named, *_, unnamed, textless = sketches.compare_with_edits(frame).orderBy(F.col("doc_id").asc_nulls_last(), F.desc("n_chars")).collect()
    assert (unnamed["doc_id"], unnamed["n_chars"], unnamed["fingerprint"]) == (None, 13, named["fingerprint"])
    assert (textless["doc_id"], textless["n_chars"], textless["fingerprint"]) == (None, 0, "")
    assert {unnamed[c] for c in unnamed.asDict() if c.startswith(("edited", "near", "contained"))} == {None}


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(6)
    made = [(i, rng.normal(size=8).round(1).tolist()) for i in range(700)]
    odd = [(900, None), (901, [None] + [0.5] * 7), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (904, made[3][1])]
    table = spark.createDataFrame(made + odd, "vec_id long, embedding array<float>")
    vectors = table.select("vec_id", nearest.whole_numbers(table.embedding).alias("vector"))
    got = nearest.top_k(vectors, vectors.filter("vec_id % 100 = 0"), 10).collect()
    whole = {i: np.floor(np.array(v, "f4").astype("f8") * 1024) for i, v in [*made, odd[-1]]}
    expected = set()
    for q in range(0, 700, 100):
        scores = sorted((-int(whole[q] @ x), i) for i, x in whole.items() if i != q)[:10]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)}
    assert {tuple(r) for r in got} == expected
    assert nearest.top_k(vectors.limit(0), vectors.limit(0)).count() == 0


def test_united_sketches_are_those_of_both_texts(spark):
    # Word salad made up for the test: from one shingle to many, so that some texts have only a stand-in.
    rng = np.random.default_rng(9)
    made = [[" ".join(rng.integers(0, 10**6, int(rng.integers(5, 5 + size))).astype(str)) for _ in "ab"] for size in (1, 2, 3, 9, 80) * 60]
    texts = spark.createDataFrame(made, "a string, b string")
    a, b = sketches.sketch(texts.a), sketches.sketch(texts.b)

    def each(text) -> Column:
        words = F.split(text, " ")
        return F.transform(F.sequence(F.lit(1), F.size(words) - 4), lambda i: sketches.sketch(F.array_join(F.slice(words, i, F.lit(5)), " "))[0])

    every = F.concat(each(texts.a), each(texts.b))
    got = texts.select(sketches.unite(a, b).alias("united"), every.alias("every"), sketches.likeness(a, b).alias("near")).collect()
    limit = -(2**63) + int(sketches.FRACTION * 2**64)
    for r in got:
        assert r["united"] == (sorted({h for h in r["every"] if h < limit}) or [min(r["every"])])
    assert sum(len(r["united"]) == 1 and r["united"][0] >= limit for r in got) > 5


def test_likeness_estimates_the_exact_one(spark):
    rng = np.random.default_rng(10)
    pairs = []
    for _ in range(60):
        words = rng.integers(0, 10**6, 600).astype(str).tolist()
        cut = int(rng.integers(0, 600))
        pairs.append((" ".join(words), " ".join(words[:cut] + rng.integers(0, 10**6, 600 - cut).astype(str).tolist())))
    frame = spark.createDataFrame(pairs, "a string, b string")
    got = [r[0] for r in frame.select(sketches.likeness(sketches.sketch(frame.a), sketches.sketch(frame.b))).collect()]

    def shingles(text: str) -> set[tuple[str, ...]]:
        words = text.split()
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    exact = [len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b)) for a, b in pairs]
    assert np.abs(np.array(got) - exact).max() < 0.1
    sizes = frame.select(F.length(sketches.as_text(sketches.sketch(frame.a))) / F.length("a")).collect()
    assert max(r[0] for r in sizes) < 0.6


def test_jobs_return_their_columns(spark, odd):
    """The digests and flags that the jobs add to their operators' results."""
    texts = {r["doc_id"]: r["text"] or "" for r in queries.read_documents(spark, odd).collect()}
    prints = queries.near_duplicate_documents(spark, odd).collect()
    assert all(r["fingerprint"] == f"{plain_simhash(texts[r['doc_id']]):016x}" for r in prints if len(texts[r["doc_id"]]) < 3_000)
    flags = queries.document_languages(spark, odd).collect()
    assert all(r["held_out"] == (crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in flags if r["doc_id"] is not None)
    ids = defaultdict(list)
    path = tokenizer("word_bpe_49k.json")
    for r in queries.token_file_contents(spark, odd).collect():
        ids[r["doc_id"]].append((r["n_tokens"], r["ids_crc32"]))
    plain = Tokenizer.from_file(path)
    for doc_id, text in list(texts.items())[:50]:
        expected = np.array([*plain.encode(text, add_special_tokens=False).ids, 1], "<u4")
        assert (len(expected), crc32(expected.tobytes())) in ids[doc_id]
    spans = queries.personal_data_spans(spark, odd).collect()
    assert all(r["base_sha256"] == hashlib.sha256(b"").hexdigest() for r in spans if not r["n_email"] + r["n_ip"] + r["n_card"] + r["n_phone"])
