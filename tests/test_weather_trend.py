"""The weather-adjusted monthly trend against NumPy least squares on built days.

Built rows include a day without wind (left out of the fit, average wind
assumed), a re-fetched day reported twice (its reports averaged), a day with
no weather at all and a measure that never varies (snow, dropped).
"""

from __future__ import annotations

import datetime as dt
import random

import numpy as np

from velolake.plans.demand import weather_adjusted_monthly_trend

FACT_SCHEMA = (
    "rental_id long, bike_id int, rental_duration_seconds int, start_station_id int, "
    "rental_start_date timestamp_ntz, end_station_id int, rental_end_date timestamp_ntz, "
    "rental_start_year int, rental_start_month int, rental_start_day int"
)
WEATHER_SCHEMA = (
    "date date, year int, month int, day_of_month int, conditions string, description string, "
    "avg_temp double, min_temp double, max_temp double, precipitation double, windspeed double, "
    "sunrise string, sunset string"
)


def _built(seed: int):
    rng = random.Random(seed)
    first = dt.date(2012, 1, 1)
    facts, weather, days = [], [], []
    rid = 0
    for k in range(100):
        day = first + dt.timedelta(days=k)
        temp = rng.uniform(-2, 25)
        precip = rng.choice([0.0, 0.0, rng.uniform(0, 12)])
        wind = None if k == 17 else rng.uniform(2, 30)
        rain = 1 if precip > 0 else 0
        mean = 30 + 0.2 * k + 2.0 * temp - 1.5 * precip - 0.4 * (wind or 15) - 4 * rain + 5 * (day.weekday() == 5)
        n = max(1, int(mean + rng.gauss(0, 3)))
        for i in range(n):
            t = dt.datetime(day.year, day.month, day.day, rng.randint(0, 23), rng.randint(0, 59))
            facts.append((rid, 1, 300, 1, t, 2, t, day.year, day.month, day.day))
            rid += 1
        if k == 40:
            days.append((day, n, None))  # no weather reported
            continue
        cond = "Rain, Overcast" if rain else "Clear"
        reports = [(temp, precip, wind)]
        if k == 55:  # re-fetched day: two reports, averaged
            reports = [(temp - 1, precip, wind), (temp + 1, precip, wind)]
        for t_, p_, w_ in reports:
            weather.append((day, day.year, day.month, day.day, cond, "", t_, t_, t_, p_, w_, "06:00:00", "18:00:00"))
        days.append((day, n, (temp, precip, wind, float(rain), 0.0)))
    return facts, weather, days


def _numpy_expected(days):
    fit = [(d, n, w) for d, n, w in days if w is not None and None not in w]
    first = fit[0][0]
    weekdays = sorted({(d.isoweekday() % 7) + 1 for d, _, _ in fit})[1:]
    x = np.array(
        [
            [1.0, (d - first).days, *[float((d.isoweekday() % 7) + 1 == wd) for wd in weekdays], *w[:4]]
            for d, _, w in fit
        ]
    )
    y = np.array([float(n) for _, n, _ in fit])
    beta = np.linalg.lstsq(x, y, rcond=None)[0][-4:]
    means = x[:, -4:].mean(axis=0)
    out = {}
    for d, n, w in days:
        vals = [means[i] if w is None or w[i] is None else w[i] for i in range(4)]
        effect = float(np.dot(beta, np.array(vals) - means))
        key = (d.year, d.month)
        days_, rentals, eff = out.get(key, (0, 0, 0.0))
        out[key] = (days_ + 1, rentals + n, eff + effect)
    return {k: (v[0], v[1], v[2], v[1] - v[2]) for k, v in out.items()}


def test_weather_trend_matches_numpy_least_squares(spark):
    facts, weather, days = _built(9)
    got = {
        (r[0], r[1]): tuple(r)[2:]
        for r in weather_adjusted_monthly_trend(
            spark.createDataFrame(facts, FACT_SCHEMA).repartition(4), spark.createDataFrame(weather, WEATHER_SCHEMA)
        ).collect()
    }
    want = _numpy_expected(days)
    assert set(got) == set(want)
    for k in want:
        assert got[k][:2] == want[k][:2]
        assert abs(got[k][2] - want[k][2]) < 1e-6 * max(1.0, abs(want[k][2])), (k, got[k], want[k])
        assert abs(got[k][3] - want[k][3]) < 1e-6 * max(1.0, abs(want[k][3]))


def test_too_few_days_give_no_adjustment(spark):
    start = dt.datetime(2012, 5, 1, 10)
    facts = spark.createDataFrame([(1, 1, 600, 1, start, 2, start, 2012, 5, 1)], FACT_SCHEMA)
    weather = spark.createDataFrame([(start.date(), 2012, 5, 1, "Rain", "", 11.0, 9.0, 13.0, 1.0, 2.0, "", "")], WEATHER_SCHEMA)
    row = weather_adjusted_monthly_trend(facts, weather).first()
    assert row["rentals"] == 1 and row["weather_effect"] is None and row["weather_adjusted_rentals"] is None
