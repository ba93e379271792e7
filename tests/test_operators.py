"""Operators checked against brute-force Python on hand-built rows, including odd rows
(NULL keys, NULL sort values, exact repeats and one very hot key)."""

from __future__ import annotations

import contextlib
import io
import random

import numpy as np
from pyspark.sql import functions as F

from velolake.operators.dedup import first_per_key
from velolake.operators.replicate import replicate_rows
from velolake.operators.sequence import with_previous
from velolake.plans.pagerank import station_pagerank


def _nulls_last(v):
    return (v is None, v if v is not None else 0)


def test_first_per_key_matches_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(600):
        k = rng.choice([None, 1, 2, 3, 4, 5])
        rows.append((k, rng.choice([None, 1, 2, 3]), rng.choice([None, 10, 20]), rng.randint(0, 5)))
    rows += [(7, 1, 1, 1)] * 5  # exact repeats
    df = spark.createDataFrame(rows, "k int, a int, b int, c int")
    want = {}
    for r in rows:
        key = (_nulls_last(r[1]), _nulls_last(r[2]), _nulls_last(r[3]))
        if r[0] not in want or key < want[r[0]][0]:
            want[r[0]] = (key, r)
    for parts in (1, 7):
        got = {r["k"]: tuple(r) for r in first_per_key(df.repartition(parts), "k", ["a", "b"]).collect()}
        assert got == {k: v[1] for k, v in want.items()}


def test_first_per_key_descending(spark):
    df = spark.createDataFrame([(1, 5, "x"), (1, 9, "y"), (1, None, "z"), (2, None, "w")], "k int, t int, v string")
    got = {r["k"]: r["v"] for r in first_per_key(df, "k", ["t"], descending=[True]).collect()}
    assert got == {1: "y", 2: "w"}


def test_with_previous_matches_brute_force_with_hot_key(spark):
    rng = random.Random(11)
    rows = []
    for i in range(3000):
        # one key holds about a third of the rows
        k = 0 if i % 3 == 0 else rng.randint(1, 200)
        rows.append((k, rng.randint(0, 400), i, rng.choice([None, rng.randint(1, 50)])))
    df = spark.createDataFrame(rows, "k int, t int, id int, v int")
    got = {
        r["id"]: (r["prev_exists"], r["prev_id"], r["prev_v"])
        for r in with_previous(df, "k", ["t", "id"], ["id", "v"], partitions=13).collect()
    }
    want = {}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for group in by_key.values():
        group.sort(key=lambda r: (r[1], r[2]))
        prev = None
        for r in group:
            want[r[2]] = (prev is not None, prev[2] if prev else None, prev[3] if prev else None)
            prev = r
    assert got == want


def test_replicate_rows_chunks(spark):
    df = spark.createDataFrame([("a", 7), ("b", 1), ("c", 0), ("d", -2), ("e", 3)], "x string, n long")
    got = sorted(r["x"] for r in replicate_rows(df, "n", chunk=3).collect())
    assert got == ["a"] * 7 + ["b"] + ["e"] * 3


def test_pagerank_matches_power_iteration(spark):
    trips = [(1, 2)] * 3 + [(2, 3)] * 2 + [(3, 1)] + [(1, 3)] + [(4, 1)] + [(2, 5)] + [(5, 5)] + [(6, 0), (None, 2)]
    facts = spark.createDataFrame(trips, "start_station_id int, end_station_id int")
    got = {r["station_id"]: r["rank"] for r in station_pagerank(facts).collect()}
    nodes = [1, 2, 3, 4, 5]
    idx = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((5, 5))
    for a, b in trips:
        if a and b and a != b:
            w[idx[a], idx[b]] += 1
    out = w.sum(axis=1)
    r = np.full(5, 0.2)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        contrib = np.array([(r * np.divide(w[:, j], out, out=np.zeros(5), where=out > 0)).sum() for j in range(5)])
        r = 0.15 / 5 + 0.85 * (contrib + dangling / 5)
    assert set(got) == set(nodes)
    for n in nodes:
        assert abs(got[n] - r[idx[n]]) <= 1e-4 * r[idx[n]]
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_rows_matching_batch_ids_keeps_every_possible_match(spark):
    from velolake.plans.incremental import rows_matching_batch_ids

    table = spark.createDataFrame([(i,) for i in [None, 1, 5, 9, 12, 40, 41, 100]], "rental_id int")
    cases = [
        ([9, 40, 11], {9, 12, 40}),
        ([None, 41], {None, 41}),  # NULL is one rental id and matches NULL
        ([None], {None}),
        ([200, 300], set()),
    ]
    for batch_ids, want in cases:
        batch = spark.createDataFrame([(i,) for i in batch_ids], "rental_id long")
        got = {r[0] for r in rows_matching_batch_ids(table, batch).collect()}
        assert got == want, (batch_ids, got)
        matched = {i for i in batch_ids} & {r[0] for r in table.collect()}
        assert matched <= got
    empty = spark.createDataFrame([], "rental_id long")
    assert rows_matching_batch_ids(table, empty).count() == 0


def test_bounded_broadcast_keeps_rows_and_leaves_no_cache(spark):
    from velolake.operators.broadcast import bounded_broadcast

    rows = [(i, f"s{i}") for i in range(5)] + [(None, None), (1, "s1")]  # a NULL row and a repeat
    for max_bytes, broadcast in ((200, True), (50, False)):
        df = spark.createDataFrame(rows, "k int, v string")
        side = bounded_broadcast(df, max_bytes=max_bytes)
        assert sorted(map(tuple, side.collect()), key=repr) == sorted(rows, key=repr)
        assert not df.storageLevel.useMemory and not df.storageLevel.useDisk
        facts = spark.createDataFrame([(i % 6,) for i in range(40)], "k int")
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            facts.join(side, "k").explain(mode="extended")
        optimized = out.getvalue().split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
        assert ("strategy=broadcast" in optimized) == broadcast, optimized
