"""Journey duration outliers against a brute-force median per route on built journeys.

Built rows include a hot route holding a third of the journeys, a route with
too few journeys to judge, NULL stations, zero and negative durations and
exact repeats of an outlier.  Routes stay small enough that the median sketch
is exact, so the brute force takes the lower median of the sorted durations.
"""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

from velolake.plans.profiling import journey_duration_outliers

FACT_SCHEMA = (
    "rental_id long, bike_id int, rental_duration_seconds int, start_station_id int, "
    "rental_start_date timestamp_ntz, end_station_id int, rental_end_date timestamp_ntz, "
    "rental_start_year int, rental_start_month int, rental_start_day int"
)


def _rows(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    t = dt.datetime(2012, 6, 1, 8, 0)
    rows = []
    for i in range(1500):
        if i % 3 == 0:
            route = (1, 2)  # the hot route
        else:
            route = rng.choice([(2, 1), (3, 4), (4, 3), (5, 5), (None, 1), (1, None), (6, 7)])
        duration = rng.choice([rng.randint(300, 1500), rng.randint(300, 1500), 0, -20, rng.randint(5000, 90000)])
        if route == (6, 7) and i % 2:
            continue  # keep this route under the minimum journey count
        rows.append((i, i % 50, duration, route[0], t, route[1], t, 2012, 6, 1))
    rows += [(99999, 3, 40000, 1, t, 2, t, 2012, 6, 1)] * 3  # exact repeats of one outlier
    return rows


def _expected(rows, factor=3.0, min_excess=3600, min_journeys=5):
    routes = defaultdict(list)
    for r in rows:
        if r[3] is not None and r[5] is not None and r[2] is not None and r[2] > 0:
            routes[(r[3], r[5])].append(r[2])
    stats = {}
    for k, v in routes.items():
        if len(v) >= min_journeys:
            s = sorted(v)
            stats[k] = (len(v), s[math.ceil(0.5 * len(s)) - 1])
    out = []
    for r in rows:
        k = (r[3], r[5])
        if k in stats and r[2] is not None and r[2] > 0:
            n, med = stats[k]
            if r[2] > factor * med and r[2] - med >= min_excess:
                out.append((r[0], r[1], r[3], r[5], r[4], r[2], n, med, r[2] - med))
    return sorted(out)


def test_outliers_match_brute_force(spark):
    rows = _rows(4)
    facts = spark.createDataFrame(rows, FACT_SCHEMA).repartition(6)
    got = sorted(tuple(r) for r in journey_duration_outliers(facts).collect())
    want = _expected(rows)
    assert got == want
    assert len(want) > 10
    assert sum(1 for r in want if r[0] == 99999) == 3
