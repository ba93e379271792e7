"""Results that must be exact: wall-clock time, strict parsing, no dropped rows, tables left as they are.

The session runs in Europe/London, where 2012-03-25 has no 01:30.
"""

from __future__ import annotations

from datetime import datetime

import pytest

from velolake import jobs, settings
from velolake.functions.calendar import ntz_micros, seconds_between
from velolake.functions.parsing import parse_int, parse_wallclock
from velolake.plans import incremental, lake_build, pagerank, profiling, sketches, warehouse
from velolake.schemas import FACT_JOURNEYS, RAW_JOURNEY_SCHEMA, STAR_SCHEMA
from velolake.settings import fresh_dir
from velolake.sources import lake, raw
from velolake.streaming import journeys


def line(rental_id, start, arrived, duration="600", end_station=2):
    """A journey line made up for the test."""
    at = datetime.fromisoformat(arrived)
    return (rental_id, duration, 7, "01/05/2012 10:00", end_station, "B", start, 1, "A", "extract.csv", at)


def lines(spark, *rows):
    return spark.createDataFrame(list(rows), RAW_JOURNEY_SCHEMA)


def test_wall_clock_differences_ignore_the_session_zone(spark):
    row = spark.sql("SELECT timestamp_ntz'2012-03-25 01:30:00' a, timestamp_ntz'2012-03-25 02:10:00.25' b")
    got = row.select(seconds_between("b", "a"), seconds_between("a", "b"), ntz_micros("b")).first()
    assert tuple(got) == (2400, -2400, 1332641400250000)


def test_line_breaks_are_not_accepted(spark):
    df = spark.createDataFrame([("14/05/2012 19:00\n", "123\n"), ("14/05/2012 19:00", "123")], "t string, n string")
    got = [tuple(r) for r in df.select(parse_wallclock("t"), parse_int("n")).collect()]
    assert got == [(None, None), (datetime(2012, 5, 14, 19), 123)]


def test_half_a_second_over_the_limit_is_late(spark):
    late = line(1, "01/05/2012 10:00", "2012-05-31 10:00:00.500000")
    row = profiling.late_arrival_report(lines(spark, late)).first()
    assert row["late_lines"] == 1 and row["max_lag_days"] > 30


def test_resuming_over_an_older_lake_equals_a_full_build(spark, tiny):
    """An older complete lake, then a new build that stopped after the facts."""
    root, whole = fresh_dir(spark, "resume-test"), fresh_dir(spark, "whole-test")
    stations, weather = raw.read_station_list(spark, tiny), raw.read_weather_docs(spark, tiny)
    new = raw.read_journeys(spark, tiny)
    lake_build.build_lake(spark, new.filter("rental_id % 3 = 0"), stations, weather, root)
    lake_build.build_station_dim(spark, stations, root)
    lake_build.build_fact_journeys(spark, new, root)
    facts = sorted(lake.read_table(spark, FACT_JOURNEYS, root).inputFiles())
    lake_build.resume_lake_build(spark, new, stations, weather, root)
    lake_build.build_lake(spark, new, stations, weather, whole)
    for spec in STAR_SCHEMA:
        resumed, expected = (lake.read_table(spark, spec, folder) for folder in (root, whole))
        assert resumed.count() == expected.count()
        assert resumed.exceptAll(expected).isEmpty()
    assert sorted(lake.read_table(spark, FACT_JOURNEYS, root).inputFiles()) == facts


def test_every_destination_counts(spark):
    pairs = [(s, e) for s in range(1, 30) for e in range(s)] * 2
    facts = spark.createDataFrame(pairs, "start_station_id int, end_station_id int")
    got = {r["start_station_id"]: r["destinations"] for r in sketches.approx_distinct_routes_per_station(facts).collect()}
    assert got == {s: s for s in range(1, 30)}


def test_quarantined_lines_are_written_beside_the_facts(spark, tiny):
    root = fresh_dir(spark, "quarantine-test")
    spark.conf.set(settings.LAKE_ROOT_CONF, root)
    try:
        dropped = jobs.quarantine_rejected_journeys(spark, tiny).count()
        kept = jobs.build_fact_journeys(spark, tiny).count()
    finally:
        spark.conf.unset(settings.LAKE_ROOT_CONF)
    assert spark.read.parquet(f"{root}/quarantined_journeys").count() == dropped
    assert dropped + kept == spark.read.parquet(f"{tiny}/journeys.parquet").count()


def test_hourly_starts_keep_wall_clock_type(spark):
    root, out = fresh_dir(spark, "hourly-test"), fresh_dir(spark, "hourly-result")
    lake_build.build_fact_journeys(spark, lines(spark, line(1, "25/03/2012 01:59", "2012-04-03")), root)
    journeys.hourly_station_starts_stream(spark, root, out, fresh_dir(spark, "hourly-state")).awaitTermination()
    assert dict(spark.read.parquet(out).dtypes)["window_start"] == "timestamp_ntz"
    assert spark.read.parquet(out).first()["window_start"] == datetime(2012, 3, 25, 1)


def test_unconverged_ranks_are_refused(spark):
    pairs = [(1, 2), (2, 3), (3, 1), (3, 2), (1, 3), (2, 4)]
    facts = spark.createDataFrame(pairs, "start_station_id int, end_station_id int")
    with pytest.raises(RuntimeError):
        pagerank.station_pagerank(facts, max_iterations=2)


def test_reset_warehouse_is_empty_the_second_time(spark):
    folder = fresh_dir(spark, "reset-test")
    for _ in range(2):
        warehouse.reset_warehouse(spark, folder, "reset_test")
        table = spark.table("reset_test.dim_docking_stations")
        assert table.count() == 0
        row = spark.range(1).selectExpr(*[f"cast(1 as {f.dataType.simpleString()}) as {f.name}" for f in table.schema])
        row.write.insertInto("reset_test.dim_docking_stations")
        assert spark.table("reset_test.dim_docking_stations").count() == 1


def test_month_emptied_by_a_correction_is_empty(spark):
    root = fresh_dir(spark, "upsert-test")
    lake_build.build_fact_journeys(spark, lines(spark, line(1, "01/05/2012 10:00", "2012-05-03"), line(2, "01/07/2012 10:00", "2012-07-03")), root)
    moved = lines(spark, line(1, "01/06/2012 10:00", "2012-08-01"))
    got = incremental.upsert_corrected_journeys(spark, root, moved)
    assert sorted((r["rental_id"], r["rental_start_month"]) for r in got.collect()) == [(1, 6), (2, 7)]


def test_reports_and_checks_read_a_configured_lake_and_leave_it_alone(spark, tiny):
    expected = [tuple(r) for r in jobs.rentals_per_month(spark, tiny).collect()]
    root = fresh_dir(spark, "lake-test")
    spark.conf.set(settings.LAKE_ROOT_CONF, root)
    try:
        jobs.build_lake(spark, tiny)
        files = {spec.name: sorted(lake.read_table_with_partitions(spark, spec, root).inputFiles()) for spec in STAR_SCHEMA}
        report = jobs.rentals_per_month(spark, tiny)
        assert [tuple(r) for r in report.collect()] == expected
        assert all(f.startswith(f"file://{root}") or root in f for f in report.inputFiles())
        assert all(r["row_count"] for r in jobs.check_record_counts(spark, tiny).collect())
        jobs.distance_by_weather(spark, tiny).collect()
        jobs.check_duplicates(spark, tiny).collect()
        assert files == {spec.name: sorted(lake.read_table_with_partitions(spark, spec, root).inputFiles()) for spec in STAR_SCHEMA}
        assert lake.read_table(spark, FACT_JOURNEYS, root).count()
    finally:
        spark.conf.unset(settings.LAKE_ROOT_CONF)


def test_few_bikes_are_counted_exactly(spark):
    # Made up: 4,000 groups of 15 bikes, and one whose journeys name none.
    groups = spark.range(60_000).selectExpr("int(id % 4000) rental_start_year", "1 rental_start_month", "int(id * 7919) bike_id")
    rows = groups.unionByName(spark.sql("SELECT -1 rental_start_year, 1 rental_start_month, CAST(NULL AS INT) bike_id"))
    counts = sketches.approx_distinct_bikes_per_month(rows).groupBy("distinct_bikes").count().collect()
    assert sorted(map(tuple, counts)) == [(0, 1), (15, 4000)]


def test_ranking_leaves_nothing_cached(spark):
    facts = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (1, 3)], "start_station_id int, end_station_id int")
    cached = spark.sparkContext._jsc.getPersistentRDDs().size()
    assert pagerank.station_pagerank(facts, tolerance=0.01).count() == 3
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == cached
