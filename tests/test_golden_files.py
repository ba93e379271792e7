"""The hand-written golden fixture, read from CSV and JSON files through the file sources.

The journeys, stations and weather below are made up for the test; each row
exercises one rule (duplicates, the cutoff, round trips, shared coordinates,
unknown and unlocated stations, bad values, the clock-change gap, a leap day
and the following year).
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest

from velolake.plans import lake_build, reports
from velolake.plans.staging import stage_journeys
from velolake.sources import raw

STATIONS = """Go live,Docking Station,Docking station ID,Docking points,Latitude,Longitude
Jul-10,"Alder Road, North",1,19,51.50,-0.10
Jul-10,"Birch Lane, North",2,30,51.52,-0.10
Mar-11,"Cedar Walk, West",3,24,51.50,-0.15
Mar-11,"Damson Court, North",4,10,51.50,-0.10
Apr-11,"Elm Yard, South",5,12,,
"""

JOURNEYS = """Rental Id,Duration,Bike Id,End Date,EndStation Id,EndStation Name,Start Date,StartStation Id,StartStation Name
1,600,11,01/01/2012 08:10,2,Birch,01/01/2012 08:00,1,Alder
1,600,11,01/01/2012 08:10,2,Birch,01/01/2012 08:00,1,Alder
2,119,12,01/01/2012 08:02,3,Cedar,01/01/2012 08:00,1,Alder
3,60,13,02/01/2012 09:01,1,Alder,02/01/2012 09:00,1,Alder
4,359,14,02/01/2012 10:06,4,Damson,02/01/2012 10:00,1,Alder
5,900,15,01/01/2012 00:15,2,Birch,01/01/2012 00:00,1,Alder
6,900,16,03/01/2012 10:15,2,Birch,not a date,1,Alder
7,-120,17,,0,,29/02/2012 07:00,2,Birch
8,1800,18,29/02/2012 08:30,99,Unknown,29/02/2012 08:00,2,Birch
9,240,19,29/02/2012 09:04,5,Elm,29/02/2012 09:00,2,Birch
10,abc,20,25/03/2012 02:40,3,Cedar,25/03/2012 01:30,2,Birch
11,420,21,01/01/2013 12:07,3,Cedar,01/01/2013 12:00,2,Birch
"""

WEATHER = {
    "address": "Testville",
    "days": [
        {"datetime": "2012-01-01", "conditions": "Rain", "description": "Showers.", "temp": 9.0, "tempmin": 6.0,
         "tempmax": 12.0, "precip": 4.5, "windspeed": 15.0, "sunrise": "08:06:00", "sunset": "16:01:00",
         "snow": None, "stations": ["a", "b"]},
        {"datetime": "2012-01-02", "conditions": "Clear", "temp": 5.0},
        {"datetime": "2012-02-29", "conditions": "Snow", "temp": -1.0},
    ],
}


@pytest.fixture(scope="module")
def golden(spark):
    folder = tempfile.mkdtemp(prefix="velolake-golden-")
    for name, text in (("stations.csv", STATIONS), ("journeys.csv", JOURNEYS)):
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(text)
    with open(os.path.join(folder, "weather.json"), "w") as fh:
        json.dump(WEATHER, fh, indent=2)
    lines = raw.read_journey_csv(spark, os.path.join(folder, "journeys.csv"))
    stations = lake_build.station_dim_table(raw.read_station_csv(spark, os.path.join(folder, "stations.csv")))
    weather = lake_build.weather_dim_table(raw.read_weather_json(spark, os.path.join(folder, "weather.json")))
    facts = stage_journeys(lines)
    return facts, stations, weather


def test_row_counts(golden):
    facts, stations, weather = golden
    assert stations.count() == 5
    assert sorted(r["rental_id"] for r in facts.collect()) == [1, 2, 3, 4, 7, 8, 9, 10, 11]
    assert lake_build.time_dim_table(facts).count() == 9
    assert lake_build.time_dim_table(facts, distinct=True).count() == 8
    assert weather.count() == 3


def test_distances(golden):
    facts, stations, _ = golden
    got = {r["rental_id"]: r["journey_distance_km"] for r in lake_build.distance_table(facts, stations).collect()}
    assert got == {1: 2.22, 2: 3.46, 3: None, 4: None, 10: 4.11, 11: 4.11}


def test_clock_change_gap_and_bad_duration(golden):
    facts, _, _ = golden
    row = facts.where("rental_id = 10").first()
    assert row["rental_start_date"] == dt.datetime(2012, 3, 25, 1, 30)
    assert row["rental_duration_seconds"] is None
    hour = lake_build.time_dim_table(facts.where("rental_id = 10")).first()["hour"]
    assert hour == 1


def test_rentals_per_month(golden):
    facts, _, _ = golden
    assert [tuple(r) for r in reports.rentals_per_month(facts).collect()] == [(1, 4, 5), (2, 2, 17)]


def test_distance_by_weather(golden):
    facts, stations, weather = golden
    from velolake.operators.stations import locate_journeys

    located = locate_journeys(facts, stations)
    got = [tuple(r) for r in reports.distance_by_weather(located, weather).collect()]
    assert got == [(1, "Clear", None), (1, "Rain", 3.3), (2, "Snow", None), (3, None, 4.1)]
    full = {(r[1], r[2]): r[3] for r in reports.distance_by_weather_full_date(located, weather).collect()}
    assert full[(1, "Rain")] == 2.8
    assert full[(1, None)] == 4.1
