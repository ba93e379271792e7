"""Building, resuming, loading and reloading: whatever happens in between, the tables end as one full build leaves them."""

from __future__ import annotations

import contextlib
import csv
import datetime as dt
import json
import os
from collections import Counter
from unittest import mock

import pytest
from pyspark.sql import functions as F

from velolake import jobs, settings
from velolake.plans import incremental, lake_build, mart, warehouse
from velolake.schemas import DIM_JOURNEY_DISTANCES, DIM_TIME, FACT_JOURNEYS, JOURNEY_CSV_SCHEMA, RAW_JOURNEY_SCHEMA, STAR_SCHEMA
from velolake.sources import lake, raw


@pytest.fixture
def inputs(spark, tiny):
    return raw.read_journeys(spark, tiny), raw.read_station_list(spark, tiny), raw.read_weather_docs(spark, tiny)


def contents(spark, root: str, specs=STAR_SCHEMA) -> dict[str, Counter]:
    return {spec.name: Counter(map(str, lake.read_table(spark, spec, root).collect())) for spec in specs}


def files(root: str) -> dict[str, float]:
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(root) for f in names}


def line(rental: int | None, start: str, arrived: dt.datetime, bike: int = 1, end_station: int = 2):
    """A journey line made up for the test."""
    return (rental, "600", bike, start[:-2] + "59", end_station, "B", start, 1, "A", "f", arrived)


def test_delivered_files_give_the_same_lake(spark, inputs, tmp_path):
    lines, stations, _ = inputs
    for folder, df in (("journeys", lines.select(*JOURNEY_CSV_SCHEMA.fieldNames())), ("docking_stations", stations)):
        rows = [[v.replace("\n", " ").replace("\r", " ") if isinstance(v, str) else v for v in r] for r in df.collect()]
        rows[0][5 if folder == "journeys" else 1] = 'The "Old", red Dock '  # made up: quotes, commas and an outer space
        for part in range(3):
            target = tmp_path / "in" / folder / str(2012 + part)
            target.mkdir(parents=True)
            with open(target / "extract.csv", "w", newline="", encoding="utf-8") as file:
                csv.writer(file).writerows([df.columns, *rows[part::3]])
    weather = {"address": "Testville", "days": [{"datetime": "2012-01-02", "conditions": "Rain, Overcast", "temp": 4.5}, {"datetime": "?"}]}
    (tmp_path / "in" / "weather").mkdir()
    (tmp_path / "in" / "weather" / "a.json").write_text(json.dumps(weather, indent=2))
    spark.conf.set(settings.LAKE_ROOT_CONF, str(tmp_path / "lake"))
    try:
        totals = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.build_lake_from_files(spark, str(tmp_path / "in")).collect()}
    finally:
        spark.conf.unset(settings.LAKE_ROOT_CONF)
    docs = spark.createDataFrame([([(d["datetime"], d.get("conditions"), None, d.get("temp"), *[None] * 6) for d in weather["days"]],)], raw.WEATHER_DOC_SCHEMA)
    lake_build.build_lake(spark, lines, stations, docs, str(tmp_path / "expected"))
    got, expected = contents(spark, str(tmp_path / "lake")), contents(spark, str(tmp_path / "expected"))
    changed = got.pop("dim_docking_stations") - expected.pop("dim_docking_stations")
    assert got == expected
    assert sum(changed.values()) == 1 and "The \"Old\", red Dock '" in next(iter(changed))
    facts = lake.read_table(spark, FACT_JOURNEYS, str(tmp_path / "expected")).filter("rental_start_year = 2012 and rental_start_month = 5")
    assert totals["fact_journeys", 2012, 5] == facts.agg(F.count("*"), F.sum("rental_duration_seconds")).first()
    assert totals["dim_daily_weather", None, None] == (1, None) and totals["dim_daily_weather", 2012, 1] == (1, 4.5)


@pytest.mark.parametrize("written", [0, 3])
def test_resumed_build_keeps_no_table_of_an_older_one(spark, inputs, tmp_path, written):
    root, (lines, *others) = str(tmp_path / "lake"), inputs
    lake_build.build_lake(spark, lines.filter("arrived_at < timestamp_ntz '2012-07-01'"), *others, root)
    if written:
        with mock.patch.object(lake_build, "build_journey_distances", side_effect=InterruptedError), contextlib.suppress(InterruptedError):
            lake_build.build_lake(spark, lines, *others, root)
    with mock.patch.object(lake_build, "build_station_dim", wraps=lake_build.build_station_dim) as stations:
        lake_build.resume_lake_build(spark, lines, *others, root)
    assert stations.called == (written == 0)
    lake_build.build_lake(spark, lines, *others, str(tmp_path / "expected"))
    assert contents(spark, root) == contents(spark, str(tmp_path / "expected"))


def test_touched_month_can_become_empty(spark, tmp_path):
    early, late = dt.datetime(2012, 6, 1), dt.datetime(2012, 8, 1)
    before = [line(1, "10/05/2012 08:00", early, bike=5), line(2, "11/07/2012 08:00", early)]
    # The first rental is sent again with another start, whose line sorts first.
    batch = [line(1, "10/06/2012 08:00", late, bike=4), line(3, "12/05/2012 08:00", late, bike=9), line(3, "12/06/2012 08:00", late, bike=8)]
    batch += [line(4, "13/05/2012 08:00", late, bike=7)]
    older, newer = (spark.createDataFrame(rows, RAW_JOURNEY_SCHEMA) for rows in (before, [*batch, line(4, "13/06/2012 08:00", late, bike=6)]))
    touching = spark.createDataFrame([line(1, "10/05/2012 09:00", late, bike=6)], RAW_JOURNEY_SCHEMA)
    root = str(tmp_path / "lake")
    lake_build.build_fact_journeys(spark, older, root)
    every = older.union(newer).union(touching)
    got = incremental.refresh_month_partitions(spark, root, every, newer.union(touching).filter("rental_id != 2"))
    incremental.refresh_month_partitions(spark, root, every, touching)
    got = lake.read_table(spark, FACT_JOURNEYS, root)
    assert sorted(map(str, got.collect())) == sorted(map(str, lake_build.fact_table(every).collect()))


def test_days_load_once_and_in_any_portion(spark, inputs, tmp_path):
    lines, stations, _ = inputs
    lines = lines.filter("arrived_at < timestamp_ntz '2012-02-13'")
    tables = (FACT_JOURNEYS, DIM_TIME, DIM_JOURNEY_DISTANCES)
    at_once, by_day = str(tmp_path / "at-once"), str(tmp_path / "by-day")
    report = incremental.load_days(spark, at_once, lines, stations).orderBy("load_date").collect()
    days = [r["load_date"] for r in report]
    singly = [incremental.load_days(spark, by_day, lines.filter(F.to_date("arrived_at") == day), stations).first() for day in days]
    assert singly == report
    whole = contents(spark, at_once, tables)
    assert whole == contents(spark, by_day, tables)
    assert report[-1]["journeys_total"] == lake_build.fact_table(lines).count() == whole["fact_journeys"].total()
    assert sum(r["distances_added"] for r in report) == whole["dim_journey_distances"].total()

    again = incremental.load_days(spark, at_once, lines, stations).collect()
    assert {(r["journeys_added"], r["distances_added"], r["journeys_total"]) for r in again} == {(0, 0, report[-1]["journeys_total"])}
    assert contents(spark, at_once, tables) == whole


def test_day_that_broke_off_is_completed(spark, inputs, tmp_path):
    lines, stations, _ = inputs
    lines, tables = lines.filter("arrived_at < timestamp_ntz '2012-02-13'"), (FACT_JOURNEYS, DIM_TIME, DIM_JOURNEY_DISTANCES)
    broken, whole = str(tmp_path / "broken"), str(tmp_path / "whole")
    incremental.load_days(spark, whole, lines, stations)
    for stop_at in (DIM_TIME, DIM_JOURNEY_DISTANCES):
        write = lake.write_table

        def failing(df, spec, root, mode="overwrite"):
            if spec is stop_at:
                raise InterruptedError
            return write(df, spec, root, mode)

        with mock.patch.object(lake, "write_table", failing), pytest.raises(InterruptedError):
            incremental.load_days(spark, broken, lines, stations)
    incremental.load_days(spark, broken, lines, stations)
    assert contents(spark, broken, tables) == contents(spark, whole, tables)


def test_append_adds_only_unknown_rentals(spark, tmp_path):
    early, late = dt.datetime(2012, 6, 1), dt.datetime(2012, 8, 1)
    held = [line(1, "10/05/2012 08:00", early), line(None, "10/05/2012 08:00", early)]
    batch = [line(1, "10/05/2012 08:00", late, bike=9), line(None, "11/05/2012 08:00", late), line(2, "12/05/2012 08:00", late), line(2, "12/05/2012 08:00", late)]
    root = str(tmp_path / "lake")
    lake_build.build_fact_journeys(spark, spark.createDataFrame(held, RAW_JOURNEY_SCHEMA), root)
    for _ in range(2):
        got = incremental.append_new_journeys(spark, root, spark.createDataFrame(batch, RAW_JOURNEY_SCHEMA))
        assert sorted((str(r["rental_id"]), r["bike_id"], r["rental_start_day"]) for r in got.collect()) == [("1", 1, 10), ("2", 1, 12), ("None", 1, 10)]


def test_reload_replaces_rows_and_sets_bad_ones_aside(spark, odd, tmp_path):
    inputs = raw.read_journeys(spark, odd), raw.read_station_list(spark, odd), raw.read_weather_docs(spark, odd)
    lake_build.build_lake(spark, *inputs, str(tmp_path / "lake"))
    tables = {spec.name: lake.read_table(spark, spec, str(tmp_path / "lake")) for spec in STAR_SCHEMA}
    first = warehouse.reload_warehouse(spark, tables, str(tmp_path / "a"), "wh_reload").collect()
    second = warehouse.reload_warehouse(spark, tables, str(tmp_path / "b"), "wh_reload").collect()
    assert first == second
    for r in second:
        rows = tables[r["table_name"]]
        assert r["rows_loaded"] + r["rows_set_aside"] == rows.count() and r["row_count"] == r["rows_loaded"]
        aside = spark.read.parquet(str(tmp_path / "b" / "set_aside" / r["table_name"]))
        stored = spark.table(f"wh_reload.{r['table_name']}")
        assert aside.count() == r["rows_set_aside"] and aside.filter(F.size("broken_rules") == 0).count() == 0
        assert Counter(map(str, stored.union(aside.drop("broken_rules")).collect())) == Counter(map(str, rows.collect()))
    assert sum(r["rows_set_aside"] for r in second) > 0
    empty = {name: df.limit(0) for name, df in tables.items()}
    assert {r["row_count"] for r in warehouse.reload_warehouse(spark, empty, str(tmp_path / "c"), "wh_reload").collect()} == {0}


def test_any_warehouse_can_be_checked(spark, tmp_path):
    spark.sql("CREATE DATABASE wh_unknown")
    assert warehouse.check_warehouse(spark, "wh_unknown").count() == 0
    nan, odd_names = float("nan"), "`a.b` STRING, n DOUBLE, parts ARRAY<INT>, tags MAP<STRING, INT>"
    spark.sql(f"CREATE TABLE wh_unknown.Readings ({odd_names}) USING parquet LOCATION '{tmp_path}/r'")
    spark.createDataFrame([("x", nan, [1], {"k": 1}), ("x", nan, [1], {"k": 1}), ("X", None, None, None), (None, None, None, None)], odd_names).write.insertInto("wh_unknown.Readings")
    spark.sql(f"CREATE TABLE wh_unknown.nothing (id INT) USING parquet LOCATION '{tmp_path}/n'")
    spark.sql("CREATE VIEW wh_unknown.seen AS SELECT 1 AS one")
    spark.createDataFrame([(1,)], "id int").createOrReplaceTempView("passing")
    before = files(str(tmp_path))
    got = sorted(map(tuple, warehouse.check_warehouse(spark, "wh_unknown").collect()))
    assert got == [("nothing", 0, 0, False, True), ("readings", 4, 3, True, False)]
    assert files(str(tmp_path)) == before


def test_lake_reports_leave_the_lake_alone(spark, inputs, tmp_path, tiny):
    lake_build.build_lake(spark, *inputs, str(tmp_path))
    before = files(str(tmp_path))
    rows = mart.lake_reports(spark, str(tmp_path)).collect()
    assert rows == mart.lake_reports(spark, str(tmp_path)).collect() and files(str(tmp_path)) == before
    monthly = [tuple(r) for r in jobs.rentals_per_month(spark, tiny).collect()]
    weather = [tuple(r) for r in jobs.distance_by_weather(spark, tiny).collect()]
    assert [(r["month"], r["rentals"], r["avg_duration_mins"]) for r in rows if r["report"] == "rentals_per_month"] == monthly
    assert [(r["month"], r["weather_condition"], r["avg_distance_km"]) for r in rows if r["report"] == "distance_by_weather"] == weather
