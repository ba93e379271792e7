"""Peaks, station groups, the journey mart and stored distances against plain Python versions."""

from __future__ import annotations

import datetime as dt
import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest

from velolake import jobs
from velolake.plans import concurrency, demand, mart, station_groups
from velolake.plans.model import JourneyModel


@pytest.fixture(scope="module")
def model(spark, odd):
    return JourneyModel.from_source(spark, odd)


def minute_by_minute(rides: list[tuple]) -> dict:
    under_way, days = Counter(), set()
    for start, end in rides:
        if start and end and end > start:
            days.add(start.date())
            while start < end:
                under_way[start] += 1
                start += dt.timedelta(minutes=1)
    found = {}
    for minute in sorted(under_way):
        if minute.date() in days and under_way[minute] > found.get(minute.date(), (0,))[0]:
            found[minute.date()] = under_way[minute], minute
    return found


def test_peaks_equal_a_count_minute_by_minute(spark, model):
    day = dt.datetime(2012, 3, 24, 22, 0)
    # Made up: days without a start, a peak at midnight, a clock change, an end in another's start minute.
    made = [(day, day + dt.timedelta(days=4)), (day, day + dt.timedelta(hours=2, minutes=1)), (day + dt.timedelta(days=1, hours=3), day + dt.timedelta(days=1, hours=4))]
    made += [(day + dt.timedelta(days=1, hours=4), day + dt.timedelta(days=1, hours=5)), (day + dt.timedelta(hours=4), None), (day, day), (day, day - dt.timedelta(hours=1))]
    made += [(day + dt.timedelta(days=3), day + dt.timedelta(days=3, minutes=1))]
    small = spark.createDataFrame(made, "rental_start_date timestamp_ntz, rental_end_date timestamp_ntz")
    for facts in (small, model.facts):
        rides = [tuple(r) for r in facts.select("rental_start_date", "rental_end_date").collect()]
        got = {r["use_date"]: (r["peak_journeys"], r["peak_at"]) for r in concurrency.peak_concurrent_journeys(facts).collect()}
        assert got == minute_by_minute(rides)
    assert concurrency.peak_concurrent_journeys(small.limit(0)).count() == 0


def test_station_groups_are_close_to_the_best_split(spark, model):
    got = station_groups.station_usage_groups(model.facts).collect()
    starts = defaultdict(lambda: np.zeros(24))
    for r in model.facts.filter("start_station_id != 0").collect():
        starts[r["start_station_id"]][r["rental_start_date"].hour] += 1
    assert {r["station_id"]: r["departures"] for r in got} == {s: int(n.sum()) for s, n in starts.items()}
    profiles = np.array([starts[r["station_id"]] / starts[r["station_id"]].sum() for r in got])
    groups = np.array([r["usage_group"] for r in got])
    assert set(groups) == {0, 1, 2, 3}
    apart = np.sqrt(((profiles[:, None] - [profiles[groups == g].mean(0) for g in range(4)]) ** 2).sum(2))
    own = apart[np.arange(len(groups)), groups]
    assert np.allclose(own, [r["distance_to_centre"] for r in got], atol=1e-9) and (own <= apart.min(1) + 1e-3).all()
    others = [(station_groups.split(profiles, 4, np.random.default_rng(1_000 + i))[1] ** 2).sum() for i in range(200)]
    assert (own**2).sum() <= min(others) / 0.9
    same = model.facts.filter("rental_start_date is not null").limit(1)
    assert [r["usage_group"] for r in station_groups.station_usage_groups(same).collect()] == [0]


def test_mart_has_one_row_per_journey(spark, model):
    extra = spark.createDataFrame([("", "Zz", 1, 1, None, None), ("", "Aa", 1, 1, -80.0, 0.0), ("", "Bb", 1, 1, -80.0, 0.0), ("", "None", None, 1, 1.0, 1.0)], model.stations.schema)
    stations = model.stations.unionByName(extra)
    weather = model.weather.unionByName(model.weather.limit(50))
    got = mart.journey_mart_table(model.facts, stations, weather).collect()
    facts = model.facts.collect()
    assert Counter(r["rental_id"] for r in got) == Counter(r["rental_id"] for r in facts)
    lines = defaultdict(list)
    for r in stations.collect():
        key = [(r[c] is None, r[c] or 0) for c in ("docking_station_latitude", "docking_station_longitude")]
        lines[r["docking_station_id"]].append((*key, r["docking_station_name"] is None, r["docking_station_name"] or ""))
    days = defaultdict(list)
    for r in weather.collect():
        days[r["date"]].append([(v is None, v if v is not None else 0) for v in r])
    at = weather.columns.index("conditions")
    for r in got:
        for end in ("start", "end"):
            listed = lines.get(r[f"{end}_station_id"]) if r[f"{end}_station_id"] is not None else None
            assert r[f"{end}_station_name"] == (None if not listed or min(listed)[2] else min(listed)[3])
        report = days.get(r["rental_start_date"].date())
        assert r["conditions"] == (min(report)[at][1] or None if report else None)
        assert r["weekday"] == r["rental_start_date"].isoweekday() % 7 + 1 and r["hour"] == r["rental_start_date"].hour


def test_mart_is_written_and_replaced(spark, tiny):
    got = jobs.build_journey_mart(spark, tiny)
    assert got.count() == jobs.stage_journeys(spark, tiny).count()
    assert "rental_start_month_=5" in " ".join(got.inputFiles())


def test_stored_and_computed_distances_agree(model):
    rows = mart.route_distance_lookup_join(model.distances(), model.stations).collect()
    assert len(rows) == model.distances().count() and any(r["lookup_distance_km"] for r in rows)
    for r in rows:
        a, b = r["lookup_distance_km"], r["computed_distance_km"]
        assert (a is None) == (b is None) and (a is None or abs(a - b) < 0.011)


def test_summary_equals_counts_over_every_subset(spark, model):
    journeys = mart.journey_mart_table(model.facts, model.stations, model.weather)
    got = {tuple(r)[:7]: tuple(r)[7:] for r in mart.journey_summary_table(journeys).collect()}
    groups = defaultdict(list)
    for r in journeys.collect():
        for m, s, c in itertools.product((True, False), repeat=3):
            month = (r["rental_start_year"], r["rental_start_month"]) if m else (None, None)
            groups[m, s, c, *month, r["start_station_id"] if s else None, r["conditions"] if c else None].append(r)
    assert got.keys() == groups.keys()
    for key, rows in groups.items():
        bikes = len({r["bike_id"] for r in rows} - {None})
        seconds, km = ([r[c] for r in rows if r[c] is not None] for c in ("rental_duration_seconds", "journey_distance_km"))
        assert got[key][:3] == (len(rows), bikes, sum(seconds) if seconds else None)
        assert got[key][3] == (pytest.approx(sum(km)) if km else None)


def test_training_rows_know_only_the_past(spark, model):
    got = {(r["station_id"], r["use_date"]): r for r in demand.demand_training_table(model.facts, model.weather).collect()}
    starts, day = defaultdict(Counter), dt.timedelta(days=1)
    for r in model.facts.filter("start_station_id != 0").collect():
        starts[r["start_station_id"]][r["rental_start_date"].date()] += 1
    last = max(max(days) for days in starts.values())
    reports = {r["date"]: r for r in mart.one_report_per_date(model.weather).collect()}
    assert got.keys() == {(s, d) for s, days in starts.items() for d in reports if min(days) <= d <= last}
    for (station, date), r in got.items():
        days = starts[station]
        before = [days[date - i * day] if date - i * day >= min(days) else None for i in range(1, 29)]
        known = [n for n in before if n is not None]
        assert (r["departures"], r["departures_day_before"], r["departures_week_before"]) == (days[date], before[0], before[6])
        assert r["mean_departures_28_days"] == (pytest.approx(sum(known) / len(known)) if known else None)
        assert (r["weekday"], r["month"], r["conditions"]) == (date.isoweekday() % 7 + 1, date.month, reports[date]["conditions"])
    assert demand.demand_training_table(model.facts, model.weather.limit(0)).count() == 0
