"""Learned operators: held-out accuracy on made-up text, and defined results for odd rows."""

from __future__ import annotations

import itertools
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from velolake.llm import language, personal_data, toxicity
from velolake.llm.queries import held_out
from velolake.llm.samples import labelled_texts

SYLLABLES = {"aa": "ka lo mi ten ru".split(), "bb": "schö grä wün ßei tz".split(), "cc": "que ción ñas lla ío".split()}


def made_up_text(rng, syllables: list[str], words: int) -> str:
    return " ".join("".join(rng.choice(syllables, rng.integers(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def texts(spark):
    rng = np.random.default_rng(1)
    rows = [(i, made_up_text(rng, SYLLABLES[lang], int(rng.integers(3, 200))), lang) for i, lang in enumerate(rng.choice(["aa", "bb", "cc"], 600))]
    odd = [(1_000, None, "aa"), (1_001, "", "aa"), (1_002, "12 :-) 34", "bb"), (1_003, "KALOMI " * 5_000, None), (1_003, "KALOMI " * 5_000, None)]
    return spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")


def test_language_of_held_out_texts(texts):
    learned = texts.filter(~held_out(4, 2)).selectExpr("doc_id", "lang AS label")
    rows = language.identify(texts, language.train(texts, learned)).filter((held_out(4, 2)) | (texts.doc_id >= 1_000)).collect()
    plain = [r for r in rows if r["doc_id"] < 1_000]
    assert np.mean([r["lang_pred"] == r["lang"] for r in plain]) > 0.97
    odd = {r["doc_id"]: r["lang_pred"] for r in rows if r["doc_id"] >= 1_000}
    assert odd == {1_000: "und", 1_001: "und", 1_002: "und", 1_003: "aa"}


def test_no_labels_no_language(texts):
    none = texts.limit(0).selectExpr("doc_id", "lang AS label")
    rows = language.identify(texts, language.train(texts, none)).collect()
    assert {(r["lang_pred"], r["score"]) for r in rows} == {("und", 0.0)}


def test_unlabelled_corpus_keeps_its_texts(spark, texts):
    unlabelled = texts.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.known_languages(spark, unlabelled, "")
    assert kept.columns == texts.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [*range(600), 1_003, 1_003]


def test_fast_lookup_equals_the_trained_filters():
    network = language.ByteNetwork(["a", "b"])
    data = np.random.default_rng(2).integers(0, 256, (5, language.WINDOW)).astype("u1")
    expected = network._softmax(network._pooled(data)[0])
    assert np.allclose(network.probabilities(data, network.pair_tables()), expected, atol=1e-5)


def test_toxicity_gradients_are_right():
    network = toxicity.ToxicityNetwork({"bad": 1.0, "good": -1.0})
    network.p = {k: v.astype("f8") for k, v in network.p.items()}
    words, labels = [["bad", "day"], ["good", "morning", "all", "good"]], np.array([1.0, 0.0])

    def loss() -> float:
        flat = [w for some in words for w in some]
        rows = np.full((2, toxicity.WINDOW), -1)
        rows[0, :2], rows[1, :4] = [0, 1], [2, 3, 4, 5]
        p = toxicity._sigmoid(network.logits(rows, network.project(network.inputs(flat))))
        return float(-np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p)))

    gradients = network.gradients(words, labels)
    for name, values in network.p.items():
        place = np.unravel_index(np.abs(gradients[name]).argmax(), values.shape)
        kept, step = values[place], 0.02
        values[place] = kept + step
        above = loss()
        values[place] = kept - step
        below = loss()
        values[place] = kept
        assert (above - below) / (2 * step) == pytest.approx(gradients[name][place], rel=0.05, abs=1e-4), name


def test_toxicity_of_held_out_texts(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(900):
        words = made_up_text(rng, SYLLABLES["aa"], int(rng.integers(20, 300))).split()
        toxic = int(rng.random() < 0.2)
        for _ in range(3 * toxic):
            # Insults made up for the test.
            words.insert(int(rng.integers(0, len(words))), str(rng.choice(["Zork!", "blargh", "FNORD,"])))
        rows.append((i, " ".join(words), toxic))
    odd = [(2_000, None, None), (2_001, "", None), (2_002, "123 !?", 1), (2_003, made_up_text(rng, SYLLABLES["aa"], 20_000) + " zork blargh fnord", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, toxic int")
    network = toxicity.train(docs, docs.filter(~held_out(5, 0)).selectExpr("doc_id", "toxic AS label"))
    got = toxicity.score(docs, network).withColumn("held_out", held_out(5, 0)).collect()
    plain = [r for r in got if r["held_out"] and r["doc_id"] < 2_000]
    assert np.mean([(r["toxicity"] >= 0.5) == bool(r["toxic"]) for r in plain]) > 0.97
    odd = {r["doc_id"]: r["toxicity"] for r in got if r["doc_id"] >= 2_000}
    assert odd[2_000] == odd[2_001] == odd[2_002] == 0 and odd[2_003] > 0.5


# Personal data made up for the test.
PRIVATE = "mail jo.43@mail7.example.com or a@b, ip 187.87.99.220 not 300.1.1.1, card 4111 1111-1111 1111 not 4111111111111112, call +1 (942) 555-3625."


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """The patterns as they are written, searched from left to right."""
    found = []
    for kind, pattern in (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
        ("card", r"[0-9]([\x20-]?[0-9])+"),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
    ):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 14 <= len(digits) <= 19 and personal_data.luhn(digits),
                "phone": 10 <= len(digits) <= 15,
            }
            if good[kind]:
                found.append((kind, *m.span()))
    return sorted(found, key=lambda s: (s[1], personal_data.KINDS.index(s[0])))


def test_pattern_spans_equal_a_plain_search():
    assert [k for k, *_ in personal_data.pattern_spans(PRIVATE)] == ["email", "ip", "card", "phone"]
    rng = np.random.default_rng(4)
    parts = ["a", "b.c", "@", "@", ".", "1", "23", "255", "4111111111111111", "+1", " ", "-", "(", "é", "_", "%"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts, rng.integers(1, 14)))
        assert personal_data.pattern_spans(text) == plain_spans(text), text


def test_repeated_number_without_its_plus_is_found(spark):
    again = PRIVATE + " Again: 1 942 555 3625, order 77 1234 5678 90."
    rows = [(1, PRIVATE), (2, again), (3, "order 942 555 3625 only"), (4, None), (5, ""), (5, ""), (6, "x" * 200_000 + "@" + "1" * 200_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    field = personal_data.train(docs)
    got = {r["doc_id"]: r for r in personal_data.find_personal_data(docs, field).collect()}
    added = [s for s in got[2]["all_spans"] if s not in got[2]["pattern_spans"]]
    assert [(s["kind"], again[s["start"] : s["end"]]) for s in added] == [("phone", "1 942 555 3625")]
    assert got[1]["all_spans"] == got[1]["pattern_spans"] and not got[3]["all_spans"] + got[4]["all_spans"] + got[5]["all_spans"]
    clean = {r["doc_id"]: r["text"] for r in personal_data.redact(docs, field).collect()}
    assert clean[2].endswith("call [PHONE]. Again: [PHONE], order 77 1234 5678 90.") and clean[3] == rows[2][1] and clean[4] is None


def made_up_notes(rng, n: int) -> list[str]:
    """Notes made up for the test: phone numbers after some words, order numbers of the same length after others."""

    def number() -> str:
        return f"{rng.integers(200, 999)} {rng.integers(200, 999)} {rng.integers(1_000, 9_999)}"

    notes = []
    for _ in range(n):
        notes.append(f"Please call +1 {number()} today, order 1 {number()} is late.")
        notes.append(f"Write to host {'.'.join(map(str, rng.integers(1, 256, 4)))} or phone +1 {number()}; parcel 1 {number()}.")
    return notes


def test_field_finds_what_patterns_and_repetition_miss():
    field = personal_data.SkipChainField.train(made_up_notes(np.random.default_rng(5), 200))
    cases = {
        "Please call 1 942 555 3625 now.": ["1 942 555 3625"],  # no plus, said once
        "The order 1 942 555 3625 came.": [],
        "Our parcel 1 942 555 3625 and order 1 343 777 2121.": [],
        # After a word never seen, what stands elsewhere decides.
        "You can call 1 942 555 3625. Zork 1-942-555-3625!": ["1 942 555 3625", "1-942-555-3625"],
        "": [],
    }
    for text, expected in cases.items():
        assert not personal_data.pattern_spans(text)
        assert [text[a:b] for _, a, b in field.added_spans(text, [])] == expected, text


def enumerated_marginals(field: personal_data.SkipChainField, text: str, mentions: list, edges: list) -> np.ndarray:
    total = np.zeros((len(mentions), 5))
    own = [np.where(np.arange(5) == personal_data.KINDS.index(k) + 1, 0, -30) if k else field.own_potential(text, a, b) for k, a, b in mentions]
    for labels in itertools.product(range(5), repeat=len(mentions)):
        weight = np.exp(sum(o[i] for o, i in zip(own, labels)) + sum(p[labels[a], labels[b]] for a, b, p in edges))
        total[range(len(mentions)), labels] += weight
    return total / total.sum(1, keepdims=True)


def test_marginals_equal_those_of_all_labellings():
    field = personal_data.SkipChainField.train(made_up_notes(np.random.default_rng(6), 60))
    plain = "Ring 1 942 555 3625 or order 1 343 777 2121, host 10-2-3-4 and call +1 222 333 4444."
    repeated = "Zork 1 942 555 3625, order 1 343 777 2121, call 1-942-555-3625."
    for text, skips, exactness in ((plain, [], 1e-3), (repeated, [(0, 2)], 0.05)):
        known = personal_data.pattern_spans(text)
        mentions = sorted(known + personal_data.other_mentions(text, known), key=lambda s: s[1])
        edges = [(i, i + 1, field.neighbours) for i in range(len(mentions) - 1)] + [(*pair, field.repeats) for pair in skips]
        assert len(mentions) == 4 - len(skips)
        assert np.allclose(field.marginals(text, mentions, rounds=60), enumerated_marginals(field, text, mentions, edges), atol=exactness)


def test_models_learn_from_the_end_of_long_texts(spark):
    # Word salad made up for the test; only the very end of the long texts is toxic.
    rng = np.random.default_rng(8)
    rows = [(i, made_up_text(rng, SYLLABLES["aa"], 3_000 if i < 40 else 60) + " fnord zork" * (i % 2), i % 2) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    found = labelled_texts(docs, docs, 240)
    assert sorted(t for t, _ in found) == sorted(t for _, t, _ in rows)
    network = toxicity.train(docs, docs)
    assert toxicity.score(docs, network).filter("(toxicity >= 0.5) != (label = 1)").count() <= 5
    some = labelled_texts(docs, docs, 240, max_chars=50_000)
    assert 0 < len(some) < 240 and sum(len(t) for t, _ in some) <= 50_000 and {t for t, _ in some} <= {t for _, t, _ in rows}


def test_new_columns_replace_those_of_the_same_name(spark):
    clash = "clash string, toxicity string, score string, lang_pred string, pattern_spans string, all_spans string"
    docs = spark.createDataFrame([(1, "ka lo mi", "aa", *"abcdef")], f"doc_id long, text string, label string, {clash}")
    for got in (
        language.identify(docs, language.train(docs, docs)).select("lang_pred", "score"),
        personal_data.find_personal_data(docs, personal_data.train(docs)).select("pattern_spans", "all_spans"),
        toxicity.score(docs, None).select("toxicity"),
    ):
        assert got.count() == 1 and len(set(got.columns)) == len(got.columns)


def test_models_accept_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, label int")
    assert language.identify(docs, language.train(docs, docs)).count() == 0
    assert toxicity.score(docs, toxicity.train(docs, docs)).count() == 0
    assert personal_data.find_personal_data(docs, personal_data.train(docs)).count() == 0
