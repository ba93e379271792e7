"""The ingest stream and the reports kept current from it, against counts over rows built here."""

from __future__ import annotations

import datetime as dt

import pytest

from velolake.plans import lake_build
from velolake.plans.demand import fill_missing_weather
from velolake.schemas import DIM_JOURNEY_DISTANCES, FACT_JOURNEYS
from velolake.settings import fresh_dir
from velolake.sources import lake
from velolake.streaming import journeys as streams

LINES = (
    "rental_id long, duration string, bike_id int, end_date string, end_station_id int, end_station_name string, "
    "start_date string, start_station_id int, start_station_name string, source_file string, arrived_at timestamp_ntz"
)
STATIONS = (
    "go_live string, docking_station string, docking_station_id int, docking_points int, latitude double, longitude double"
)


def _line(rental_id, start, seconds, from_id, to_id, arrived_day):
    arrived = dt.datetime(2012, 6, arrived_day)
    end = "31/05/2012 23:59"
    return (rental_id, seconds, 7, end, to_id, f"S{to_id}", start, from_id, f"S{from_id}", f"f{arrived_day}.csv", arrived)


# Made-up journey lines of two deliveries; the second sends rental 1 again with another duration.
FIRST = [
    _line(1, "05/03/2012 08:10", "600", 1, 2, 1),
    _line(2, "05/03/2012 08:50", "30", 1, 2, 1),
    _line(3, "06/04/2012 09:00", "1199", 2, 1, 1),
]
SECOND = [
    _line(1, "05/03/2012 08:10", "6000", 1, 2, 9),
    _line(4, "25/03/2012 01:30", "120", 1, 0, 9),
    _line(None, "07/04/2012 10:59", "61", 2, 1, 9),
    _line(5, "07/05/2012 10:59", "60", 2, 1, 9),
]


@pytest.fixture
def stations(spark):
    return spark.createDataFrame([("Jul-10", "A", 1, 10, 51.5, -0.1), ("Jul-10", "B", 2, 10, 51.6, -0.1)], STATIONS)


def _land(spark, rows, landing):
    spark.createDataFrame(rows, LINES).coalesce(1).write.mode("append").parquet(landing)


def test_streams_follow_files_over_restarts(spark, stations):
    landing, root, progress = (fresh_dir(spark, name) for name in ("landing", "lake", "progress"))
    monthly, hourly = fresh_dir(spark, "monthly"), fresh_dir(spark, "hourly")
    for rows in (FIRST, SECOND):
        _land(spark, rows, landing)
        streams.ingest_journey_files(spark, landing, root, progress).awaitTermination()
        streams.monthly_rentals_stream(spark, root, monthly, progress).awaitTermination()
        streams.hourly_station_starts_stream(spark, root, hourly, progress).awaitTermination()
        streams.journey_distances_stream(spark, root, stations, progress).awaitTermination()

    facts = lake.read_table(spark, FACT_JOURNEYS, root).select("rental_id", "rental_duration_seconds").collect()
    assert sorted(map(tuple, facts), key=str) == [(1, 600), (2, 30), (3, 1199), (4, 120), (5, 60), (None, 61)]
    # A journey without an id is timed but not counted: April has 19 and 1 minutes.
    assert [tuple(r) for r in streams.monthly_rentals_result(spark, monthly).collect()] == [(3, 2, 6), (4, 1, 10)]
    assert {tuple(r) for r in spark.read.parquet(hourly).select("start_station_id", "window_start", "starts").collect()} == {
        (1, dt.datetime(2012, 3, 5, 8), 2),
        (1, dt.datetime(2012, 3, 25, 1), 1),
        (2, dt.datetime(2012, 4, 6, 9), 1),
        (2, dt.datetime(2012, 4, 7, 10), 1),
        (2, dt.datetime(2012, 5, 7, 10), 1),
    }
    # Distances leave out journeys without an id or a known end station.
    located = lake.read_table(spark, DIM_JOURNEY_DISTANCES, root).select("rental_id").collect()
    assert sorted(r[0] for r in located) == [1, 2, 3, 5]


def test_distance_stream_adds_to_a_built_table(spark, stations):
    root, progress = fresh_dir(spark, "lake"), fresh_dir(spark, "progress")
    lake_build.build_station_dim(spark, stations, root)
    lake_build.build_fact_journeys(spark, spark.createDataFrame(FIRST, LINES), root)
    lake_build.build_journey_distances(spark, root)
    more = lake_build.fact_table(spark.createDataFrame(SECOND[2:], LINES))
    lake.write_table(more, FACT_JOURNEYS, root, mode="append")

    streams.journey_distances_stream(spark, root, stations, progress).awaitTermination()

    stored = lake.read_table_with_partitions(spark, DIM_JOURNEY_DISTANCES, root)
    assert sorted(r.rental_id for r in stored.collect()) == [1, 2, 3, 5]
    assert all(r.rental_start_month_ == r.rental_start_month for r in stored.collect())


def test_missing_weather_takes_the_training_mean(spark):
    rows = [("train", 10.0, None), ("train", 20.0, None), ("train", None, None), ("test", 90.0, 3.0), ("test", None, None)]
    filled = fill_missing_weather(spark.createDataFrame(rows, "split string, temp double, wind double")).collect()
    assert [r.temp for r in filled] == [10.0, 20.0, 15.0, 90.0, 15.0]
    assert [r.wind for r in filled] == [0.0, 0.0, 0.0, 3.0, 0.0]
