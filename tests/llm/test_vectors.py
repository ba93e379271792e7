"""Vector operators against dense numpy versions over small tables with odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from velolake.llm import collisions, nearest, whitening
from velolake.llm.queries import near_vectors, whitened_vectors

NAN, INF = float("nan"), float("inf")


def clusters(rng, rows: int, width: int) -> np.ndarray:
    centres = rng.normal(size=(20, width))
    return (centres[rng.integers(0, 20, rows)] + 0.5 * rng.normal(size=(rows, width))).astype("f4")


def brute_force(vectors: dict[int, np.ndarray], queries: list[int], k: int) -> dict[int, list[tuple[int, float]]]:
    scores = {q: sorted((-float((x.astype("f8") * vectors[q].astype("f8")).sum()), i) for i, x in vectors.items() if i != q)[:k] for q in queries}
    return {q: [(i, -s) for s, i in some] for q, some in scores.items()}


def test_collisions_find_most_neighbours(spark):
    rng = np.random.default_rng(1)
    made = clusters(rng, 3_000, 24) * rng.uniform(0.2, 3, (3_000, 1)).astype("f4")
    table = spark.createDataFrame([(i, v.tolist(), "clash") for i, v in enumerate(made)], "vec_id long, vector array<float>, score string")
    got = collisions.nearest_vectors(table, table.filter("vec_id % 20 = 0"), 20).collect()
    expected = brute_force(dict(enumerate(made)), list(range(0, 3_000, 20)), 20)
    found = {(r["query_id"], r["vec_id"]): r["score"] for r in got}
    true = {(q, i): s for q, some in expected.items() for i, s in some}
    assert len(got) == len(true)
    assert len(found.keys() & true.keys()) / len(true) >= 0.9
    for r in got:
        exact = float(made[r["query_id"]].astype("f8") @ made[r["vec_id"]].astype("f8"))
        assert r["score"] == pytest.approx(exact, rel=1e-12, abs=1e-12)


def test_collisions_with_ties_and_odd_vectors(spark):
    # A third of all rows are copies of one vector; among them the least ids win.
    rows = [(i, [1.0, 2.0]) for i in range(40)] + [(100 + i, [float(i % 7), -1.0]) for i in range(80)]
    rows += [(500, None), (501, [0.0, 0.0]), (502, [NAN, 1.0]), (503, [INF, 1.0]), (504, [None, 1.0]), (505, []), (506, [9.0]), (None, [1.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<float>")
    got = collisions.nearest_vectors(table, table.filter("vec_id in (0, 3, 500, 501)"), 10).orderBy("query_id", "rank").collect()
    usable = {i: np.array([*v, 0.0][:2], "f4") for i, v in rows[:120] + [(506, [9.0])]}
    expected = brute_force(usable, [0, 3], 10)
    assert [(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in got] == [(q, n, i, s) for q, some in expected.items() for n, (i, s) in enumerate(some, 1)]
    few = table.filter("vec_id < 4")
    assert collisions.nearest_vectors(few, few, 20).count() == 12
    assert collisions.nearest_vectors(table.limit(0), table, 20).count() == collisions.nearest_vectors(table, table.limit(0), 20).count() == 0


def check_whitening(whole: np.ndarray, rows: list, model: whitening.Whitening, components: int) -> None:
    n, sums = len(whole), whole.sum(0)
    centred = whole - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    assert model.n == n and model.identity_error < 1e-9
    assert np.allclose(model.explained, values / np.trace(centred.T @ centred / n), rtol=1e-9)
    white = np.array([r["whitened"] for r in rows])
    expected = centred @ directions / np.sqrt(values)
    assert np.allclose(white * np.sign((white * expected).sum(0)), expected, atol=1e-6)
    assert [int(r["deviation"]) for r in rows] == [int(sum(int(d) ** 2 for d in n * x - sums)) for x in whole]


def test_whitening_equals_dense_eigenvectors(spark):
    rng = np.random.default_rng(2)
    # Spreads from 1 to 10,000 on top of a large common offset.
    whole = np.floor(rng.normal(size=(900, 10)) @ rng.normal(size=(10, 10)) * np.logspace(1, 4, 10)).astype("i8") + 10**6
    rows = [(i, x.tolist(), "clash") for i, x in enumerate(whole)] + [(2_000, None, ""), (2_001, [None] * 10, ""), (2_002, [1, 2], "")]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>, whitened string").repartition(5)
    model = whitening.fit(table, components=6)
    check_whitening(whole, whitening.whiten(table, model).orderBy("vec_id").collect(), model, 6)


def test_flat_directions_give_no_component(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(-50, 50, (200, 3))
    whole = np.concatenate([base, base[:, :1] + base[:, 1:2], np.full((200, 1), 7)], 1) + 10**6
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(whole)], "vec_id long, vector array<long>")
    model = whitening.fit(table)
    assert len(model.variances) == 3
    check_whitening(whole, whitening.whiten(table, model).orderBy("vec_id").collect(), model, 3)


def test_nothing_to_whiten(spark):
    for rows in ([], [(1, None)], [(1, [5, 6])], [(1, [5, 6]), (2, [5, 6])], [(1, [])]):
        table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
        got = whitening.whiten(table, whitening.fit(table)).collect()
        assert [(r["deviation"], r["whitened"]) for r in got] == [(0, [])] * sum(v is not None for _, v in rows)


def test_vector_jobs_return_their_columns(spark, odd):
    table = spark.read.parquet(f"{odd}/embeddings.parquet").collect()
    usable = {r["vec_id"]: np.array(r["embedding"], "f4") for r in table if r["embedding"] and all(x is not None and np.isfinite(x) for x in r["embedding"])}
    white = whitened_vectors(spark, odd)
    assert white.dtypes == [("vec_id", "bigint"), ("component", "int"), ("n", "bigint"), ("deviation", "bigint"), ("whitened", "double"), ("explained", "double"), ("identity_error", "double")]
    rows = white.collect()
    assert len(rows) == 32 * rows[0]["n"] and {r["component"] for r in rows} == set(range(1, 33)) and rows[0]["identity_error"] < 1e-4
    assert {r["vec_id"] for r in rows} == usable.keys()
    near = near_vectors(spark, odd)
    assert near.dtypes == [("query_id", "bigint"), ("rank", "int"), ("vec_id", "bigint"), ("score", "double")]
    assert {r["query_id"] for r in near.collect()} == {i for i in usable if i % 20 == 0}


def test_exact_search_takes_vectors_of_unequal_length(spark):
    table = spark.createDataFrame([(1, [1, 2, 3]), (2, [4]), (3, [1, 1]), (4, [])], "vec_id long, vector array<long>")
    got = nearest.top_k(table, table.filter("vec_id = 1"), 5).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in got] == [(2, 4), (3, 3), (4, 0)]
