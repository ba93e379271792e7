"""Station rebalancing needs against a brute-force dynamic programme on built journeys.

The brute force tries every opening level and every offset each minute: the
least total movement of a level that stays within 0 and the docks after every
minute.  Built rows include a hot station, same-minute arrivals and
departures, journeys crossing midnight, station 0, NULL stations and times,
an unlisted station, a station without a dock count and one with no docks.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from velolake.plans.rebalancing import station_rebalancing_needs

FACT_SCHEMA = (
    "rental_id long, bike_id int, rental_duration_seconds int, start_station_id int, "
    "rental_start_date timestamp_ntz, end_station_id int, rental_end_date timestamp_ntz, "
    "rental_start_year int, rental_start_month int, rental_start_day int"
)
STATION_SCHEMA = (
    "docking_station_live_date string, docking_station_name string, docking_station_id int, "
    "docking_points int, docking_station_latitude double, docking_station_longitude double"
)

DOCKS = {1: 3, 2: 1, 3: 0, 4: None}  # station 5 is unlisted


def _least_moves(steps: list[int], docks: int) -> int:
    """Least total movement of an offset path keeping 0 <= offset + running sum <= docks."""
    span = sum(abs(s) for s in steps) + docks + 1
    positions = range(-span, span + 1)
    inf = float("inf")
    cost = {p: (0 if 0 <= p <= docks else inf) for p in positions}
    level = 0
    for net in steps:
        level += net
        new = {}
        for p in positions:
            if 0 <= p + level <= docks:
                new[p] = min(c + abs(p - q) for q, c in cost.items() if c < inf)
            else:
                new[p] = inf
        cost = new
    return int(min(cost.values()))


def _journeys(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    base = dt.datetime(2012, 5, 1, 6, 0)
    rows = []
    for i in range(400):
        start = base + dt.timedelta(minutes=rng.randint(0, 60 * 40))
        end = start + dt.timedelta(minutes=rng.choice([0, 1, 3, 20, 300]))
        # station 1 is hot: about a third of all starts
        s = 1 if i % 3 == 0 else rng.choice([1, 2, 3, 4, 5, None])
        e = rng.choice([1, 2, 3, 4, 5, 0, None])
        if i % 37 == 0:
            end = None
        if i % 41 == 0:
            start = None
        rows.append((i, 1, 60, s, start, e, end, 2012, 5, 1))
    # arrivals and departures in the same minute at the one-dock station
    t = dt.datetime(2012, 5, 3, 8, 15)
    rows += [(1000 + k, 1, 60, 2, t, 1, t, 2012, 5, 3) for k in range(3)]
    rows += [(2000 + k, 1, 60, 1, t, 2, t, 2012, 5, 3) for k in range(2)]
    return rows


def _expected(rows: list[tuple]) -> dict:
    minutes = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for r in rows:
        for station, at, kind in ((r[3], r[4], 0), (r[5], r[6], 1)):
            if station is None or station <= 0 or at is None:
                continue
            minutes[(station, at.date())][at][kind] += 1
    out = {}
    for (station, day), per_minute in minutes.items():
        steps = [per_minute[m][1] - per_minute[m][0] for m in sorted(per_minute)]
        running, levels = 0, [0]
        for s in steps:
            running += s
            levels.append(running)
        docks = DOCKS.get(station)
        out[(station, day)] = (
            sum(v[0] for v in per_minute.values()),
            sum(v[1] for v in per_minute.values()),
            sum(steps),
            min(levels),
            max(levels),
            docks,
            None if docks is None else _least_moves(steps, docks),
        )
    return out


def test_rebalancing_matches_brute_force(spark):
    rows = _journeys(5)
    facts = spark.createDataFrame(rows, FACT_SCHEMA)
    stations = spark.createDataFrame(
        [("Jul-10", f"Station {k}", k, v, 51.5, -0.1) for k, v in DOCKS.items()]
        + [("Jul-10", "Station 1 again", 1, 2, 51.5, -0.1)],  # the larger count is kept
        STATION_SCHEMA,
    )
    got = {
        (r["station_id"], r["flow_date"]): tuple(r)[2:]
        for r in station_rebalancing_needs(facts.repartition(5), stations).collect()
    }
    want = _expected(rows)
    assert got == want
    assert any(v[6] for v in want.values()), "the built rows should need some moves"


def test_one_dock_swings_need_a_move_each():
    assert _least_moves([2, -2, 2, -2], 1) == 4
    assert _least_moves([3], 1) == 2
    assert _least_moves([1, -1, 1], 1) == 0
