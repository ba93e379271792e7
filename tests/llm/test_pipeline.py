"""The corpus pipeline, stage by stage and as a whole, over a small table of made-up documents."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture(scope="module")
def docs(spark):
    rng = np.random.default_rng(1)
    parts = {"aa": "ka lo mi ten ru".split(), "bb": "schö grä wün ßei tz".split()}
    rows = []
    for i in range(300):
        lang = "ab"[i % 2] * 2
        text = " ".join("".join(rng.choice(parts[lang], 3)) for _ in range(int(rng.integers(20, 200))))
        rows.append((i, text, lang if i % 10 else None, "web" if i % 3 else None))
    # Personal data made up for the test.
    rows += [(400 + i, rows[5][1], "bb", "web") for i in range(50)] + [(500, rows[7][1] + " jo@mail.example.com", "bb", "web")]
    rows += [(600, None, "aa", "web"), (601, "", None, None), (602, "12 34 !?", "aa", "web")]
    return spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], COLUMNS)


def test_each_stage_does_its_part(spark, docs):
    known = corpus_pipeline.known_languages(spark, docs, "").cache()
    assert known.columns == docs.columns
    assert {r["doc_id"] for r in known.collect()} == {*range(300), *range(400, 450), 500}
    assert all(r["lang"] == "ab"[r["doc_id"] % 2] * 2 for r in known.filter("doc_id < 300").collect())

    single = corpus_pipeline.without_near_duplicates(spark, known, "").cache()
    kept = {r["doc_id"] for r in single.collect()}
    assert single.columns == docs.columns and len(kept & {5, *range(400, 450)}) == 1 and len(kept & {7, 500}) == 1
    assert kept >= set(range(300)) - {5, 7}

    clean = corpus_pipeline.without_personal_data(spark, known, "")
    texts = {r["doc_id"]: (r["text"], r["n_chars"]) for r in clean.collect()}
    before = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert clean.dtypes == docs.dtypes and texts[500][0] == before[7] + " [EMAIL]"
    assert all(t == before[i] or i == 500 for i, (t, _) in texts.items()) and all(len(t) == n for t, n in texts.values())

    mixed = corpus_pipeline.mixed_sources(spark, single, "")
    assert mixed.columns == docs.columns and {r["doc_id"] for r in mixed.collect()} <= kept


def test_whole_pipeline_packs_what_is_left(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert pieces and all(r["length"] == len(r["ids"]) // 4 for r in pieces)
    room: dict[int, int] = {}
    for r in pieces:
        room[r["sequence_id"]] = room.get(r["sequence_id"], 0) + r["length"]
    assert max(room.values()) <= 2048 and len(room) <= sum(room.values()) / 2048 + 2
    assert not {r["doc_id"] for r in pieces} & {600, 601, 602}
