"""Merging files, comparing builds, withdrawing a file and reading mixed layouts, against builds and plain counts."""

from __future__ import annotations

import contextlib
import csv
import datetime as dt
import io
import re
from collections import Counter
from unittest import mock

import pytest

from tests.test_lake_upkeep import contents, files, line
from velolake import jobs, settings
from velolake.plans import incremental, lake_build, upkeep
from velolake.schemas import DIM_DOCKING_STATIONS, DIM_JOURNEY_DISTANCES, DIM_TIME, FACT_JOURNEYS, JOURNEY_TABLES, RAW_JOURNEY_SCHEMA, RAW_STATION_SCHEMA, STAR_SCHEMA
from velolake.sources import lake, raw


def parquet_files(root: str) -> Counter:
    """Data files per folder."""
    return Counter(path.rsplit("/", 1)[0] for path in files(root) if path.endswith(".parquet") and "/merging/" not in path)


@pytest.fixture
def small_days(spark, tmp_path):
    """A lake of five loaded days with journeys of two months, one start minute repeated."""
    root = str(tmp_path / "lake")
    stations = spark.createDataFrame([("", "A", 1, 5, 51.5, -0.1), ("", "B", 2, 5, 51.6, -0.1)], RAW_STATION_SCHEMA)
    for day in range(1, 6):
        arrived = dt.datetime(2012, 6, day)
        lines = [line(10 * day + i, f"0{day}/0{4 + i % 2}/2012 08:00", arrived) for i in range(4)] + [line(10 * day + 5, "09/04/2012 08:00", arrived)]
        incremental.load_days(spark, root, spark.createDataFrame(lines, RAW_JOURNEY_SCHEMA), stations)
    return root


def test_merged_files_hold_the_same_rows(spark, small_days):
    rows, held = contents(spark, small_days, JOURNEY_TABLES), parquet_files(small_days)
    report = {tuple(r)[:3]: tuple(r)[3:] for r in upkeep.compact_lake(spark, small_days).collect()}
    assert contents(spark, small_days, JOURNEY_TABLES) == rows
    assert set(parquet_files(small_days).values()) == {1} and max(held.values()) >= 5
    assert report["fact_journeys", 2012, 5] == (10, 6000.0, 5, 1) and report["dim_time", 2012, 4][::3] == (15, 1)
    # Nothing is left to merge.
    before = files(small_days)
    assert {r["files_before"] for r in upkeep.compact_lake(spark, small_days).collect()} == {1}
    assert files(small_days) == before


def test_large_partitions_keep_several_files(spark, small_days):
    rows = contents(spark, small_days, JOURNEY_TABLES)
    sizes = {(r["year"], r["month"]): r["bytes"] for r in lake.partition_files(spark, FACT_JOURNEYS, small_days).collect()}
    limit = sizes[2012, 4] // 3 + 1
    report = upkeep.compact_lake(spark, small_days, file_bytes=limit).collect()
    assert contents(spark, small_days, JOURNEY_TABLES) == rows
    after = {(r["year"], r["month"]): r["files_after"] for r in report if r["table_name"] == "fact_journeys"}
    assert after == {month: -(-size // limit) for month, size in sizes.items()}


def test_stopped_merge_is_completed(spark, small_days):
    rows = contents(spark, small_days, JOURNEY_TABLES)
    swap, calls = upkeep._swap_in, []

    def stop_with_a_month_missing(spark, spec, root):
        calls.append(spec)
        if len(calls) == 4:  # the time table's copy is whole; made up: one of its months is gone already
            lake.clear_partitions(spark, DIM_TIME, root, [(2012, 4)])
            raise InterruptedError
        swap(spark, spec, root)

    with mock.patch.object(upkeep, "_swap_in", stop_with_a_month_missing), pytest.raises(InterruptedError):
        upkeep.compact_lake(spark, small_days)
    assert calls[-1] is DIM_TIME and contents(spark, small_days, JOURNEY_TABLES) != rows
    upkeep.compact_lake(spark, small_days)
    assert contents(spark, small_days, JOURNEY_TABLES) == rows
    assert set(parquet_files(small_days).values()) == {1}


def test_compared_builds_account_for_every_row(spark, odd, tmp_path):
    lines, *others = raw.read_journeys(spark, odd), raw.read_station_list(spark, odd), raw.read_weather_docs(spark, odd)
    old, new, out = (str(tmp_path / name) for name in ("old", "new", "changes"))
    lake_build.build_lake(spark, lines.filter("arrived_at <= timestamp_ntz '2012-07-01'"), others[0].limit(900), others[1], old)
    lake_build.build_lake(spark, lines, *others, new)
    before = files(old), files(new)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in upkeep.compare_lake_builds(spark, old, new, out).collect()}
    assert (files(old), files(new)) == before

    expected = {}
    for spec in STAR_SCHEMA:
        a, b = (lake.read_table(spark, spec, root).collect() for root in (old, new))
        rentals = {r["rental_id"] for r in a if r["rental_id"] is not None} if "rental_id" in spec.column_names else None
        months = {str(r): tuple(r[c] for c in spec.partition_by) or (None, None) for r in (*a, *b)}
        ids = {str(r): r["rental_id"] for r in b} if rentals is not None else {}
        held, found = Counter(map(str, a)), Counter(map(str, b))
        for row, month in months.items():
            figures = expected.setdefault((spec.name, *month), [0, 0, 0, None if rentals is None else 0])
            more = max(found[row] - held[row], 0)
            figures[0] += min(found[row], held[row])
            figures[1] += more
            figures[2] += max(held[row] - found[row], 0)
            if more and rentals is not None and ids[row] in rentals:
                figures[3] += more
        written = spark.read.parquet(f"{out}/{spec.name}").collect()
        assert sum(r["copies"] for r in written if r["change"] == "added") == (found - held).total()
    assert got == {key: tuple(figures) for key, figures in expected.items()}
    assert sum(f[3] or 0 for f in got.values()) > 0


def test_withdrawn_file_leaves_no_trace(spark, odd, tmp_path):
    lines, *others = raw.read_journeys(spark, odd), raw.read_station_list(spark, odd), raw.read_weather_docs(spark, odd)
    root, expected = str(tmp_path / "lake"), str(tmp_path / "expected")
    lake_build.build_lake(spark, lines, *others, root)
    before, totals = files(root), {tuple(r)[:3]: r["row_count"] for r in lake_build.control_totals(spark, root, JOURNEY_TABLES).collect()}
    counts = Counter(r["source_file"] for r in lines.collect())
    name = min(counts, key=lambda f: (-counts[f], f))
    lake_build.build_lake(spark, lines.filter(lines["source_file"] != name), *others, expected)

    def stop_before_journeys(df, spec, root, keys, write=lake.replace_partitions):
        if spec is FACT_JOURNEYS:
            raise InterruptedError
        write(df, spec, root, keys)

    with mock.patch.object(lake, "replace_partitions", stop_before_journeys), pytest.raises(InterruptedError):
        upkeep.withdraw_source_file(spark, root, lines, others[0])
    upkeep.withdraw_source_file(spark, root, lines, others[0])
    assert contents(spark, root) == contents(spark, expected)
    unchanged = {path for path, time in files(root).items() if before.get(path) == time}
    assert any("/journeys/rental_start_year_=" in path for path in unchanged)

    left = files(root)
    report = {tuple(r)[:3]: tuple(r)[3:] for r in upkeep.withdraw_source_file(spark, root, lines, others[0], name).collect()}
    assert files(root) == left and all(r[0] == r[1] for r in report.values())
    assert sum(r[1] for r in report.values()) < sum(totals.values())


def test_withdrawal_reports_emptied_and_moved_rentals(spark, tmp_path):
    early, late = dt.datetime(2012, 6, 1), dt.datetime(2012, 8, 1)
    kept = [line(1, "10/06/2012 08:00", late, bike=4), line(3, "12/07/2012 08:00", late)]
    faulty = [(*line(1, "10/05/2012 08:00", early, bike=1)[:9], "faulty", early), (*line(None, "11/05/2012 08:00", early)[:9], "faulty", early)]
    lines = spark.createDataFrame(kept + faulty, RAW_JOURNEY_SCHEMA)
    stations = spark.createDataFrame([("", "A", 1, 5, 51.5, -0.1), ("", "B", 2, 5, 51.6, -0.1)], RAW_STATION_SCHEMA)
    lake_build.build_lake(spark, lines, stations, spark.createDataFrame([], raw.WEATHER_DOC_SCHEMA), str(tmp_path))
    report = upkeep.withdraw_source_file(spark, str(tmp_path), lines, stations, "faulty").filter("table_name = 'fact_journeys'").collect()
    assert sorted(tuple(r)[1:] for r in report) == [(2012, 5, 2, 0, None), (2012, 6, 0, 1, 600.0), (2012, 7, 1, 1, 600.0)]


def test_columns_are_found_by_header(spark, tmp_path):
    names = ["Rental Id", "Duration", "Bike Id", "End Date", "EndStation Id", "EndStation Name", "Start Date", "StartStation Id", "StartStation Name"]
    rows = [[str(i), "600", "7", "05/03/2012 09:00", "2", 'The "Old", Dock ', "05/03/2012 08:10", str(i), "A"] for i in range(1, 5)]
    layouts = {  # made up: orders, names, unknown and repeated columns, a byte order mark, and files that lack columns
        "2012/a.csv": [(n, i) for i, n in enumerate(names)],
        "2013/b.csv": [("﻿start_date", 6), ("STARTSTATION_ID", 7), ("note", 5), *[(n.upper(), i) for i, n in enumerate(names[:5])], ("Duration", 0)],
        "c.csv": [(n, i) for i, n in enumerate(names) if n not in ("Duration", "Start Date")],
    }
    for number, (file, columns) in enumerate(layouts.items()):
        (tmp_path / "in" / file).parent.mkdir(parents=True, exist_ok=True)
        with open(tmp_path / "in" / file, "w", newline="", encoding="utf-8") as out:
            csv.writer(out).writerows([[n for n, _ in columns], *[[r[i] for _, i in columns] for r in rows[2 * number : 2 * number + 2] or rows]])
    (tmp_path / "in" / "empty.csv").touch()
    spark.conf.set(settings.LAKE_ROOT_CONF, str(tmp_path / "lake"))
    try:
        got = jobs.build_journeys_from_mixed_layouts(spark, str(tmp_path / "in")).collect()
    finally:
        spark.conf.unset(settings.LAKE_ROOT_CONF)
    start, end = dt.datetime(2012, 3, 5, 8, 10), dt.datetime(2012, 3, 5, 9)
    assert sorted(map(tuple, got)) == [(i, 7, 600, i, start, 2, end, 2012, 3, 5) for i in range(1, 5)]
    aside = spark.read.parquet(str(tmp_path / "lake" / "files_set_aside")).collect()
    assert [(r["source_file"].rsplit("/", 1)[1], r["missing_columns"]) for r in aside] == [("c.csv", ["duration", "start_date"])]


def test_copy_before_merging_has_no_folders_to_sort_for(spark, small_days):
    upkeep._copy_crowded(spark, DIM_TIME, small_days, 2**20)
    copied = lake.table_dir(upkeep._merging(small_days), DIM_TIME)
    assert not any("month_=" in path for path in spark.read.parquet(copied).inputFiles())


def test_equal_times_are_written_by_several_tasks(spark, tmp_path):
    starts = spark.range(4000).selectExpr("timestamp_ntz'2012-05-01 08:00:00' AS rental_start_date")
    times = lake_build.time_dim_table(starts)
    with mock.patch.object(lake, "ROWS_PER_TASK", 1000):
        lake.write_table(times, DIM_TIME, str(tmp_path))
    stored = lake.read_table(spark, DIM_TIME, str(tmp_path))
    assert max(r["count"] for r in stored.groupBy("_metadata.file_name").count().collect()) <= 2000
    assert stored.count() == 4000 and stored.exceptAll(times).isEmpty()


def test_distances_in_order_are_written_by_several_tasks(spark, tmp_path):
    # Made-up journeys of one month between two stations.
    root = str(tmp_path)
    stations = "stack(2, 1, 51.5D, -0.1D, 2, 51.6D, -0.1D) AS (docking_station_id, docking_station_latitude, docking_station_longitude)"
    empty = lake.read_or_empty(spark, DIM_DOCKING_STATIONS, root)
    lake.write_table(empty.unionByName(spark.range(1).selectExpr(stations), allowMissingColumns=True), DIM_DOCKING_STATIONS, root)
    journeys = spark.range(8000).selectExpr(
        "id AS rental_id", "1 AS start_station_id", "2 AS end_station_id", "timestamp_ntz'2012-05-01 08:00:00' AS rental_start_date",
        "2012 AS rental_start_year", "5 AS rental_start_month", "1 AS rental_start_day",
    )
    facts = lake.read_or_empty(spark, FACT_JOURNEYS, root).unionByName(journeys, allowMissingColumns=True)
    lake.write_table(facts, FACT_JOURNEYS, root)
    with mock.patch.object(lake, "ROWS_PER_TASK", 1000):
        stored = lake_build.build_journey_distances(spark, root)
    assert max(r["count"] for r in stored.groupBy("_metadata.file_name").count().collect()) <= 2000
    assert stored.count() == stored.select("rental_id").distinct().count() == 8000


def test_located_journeys_of_a_load_are_counted_in_tasks_of_bounded_size(spark, tiny, tmp_path):
    lines, stations = raw.read_journeys(spark, tiny), raw.read_station_list(spark, tiny)
    with mock.patch.object(lake, "ROWS_PER_TASK", 50):
        report = incremental.load_days(spark, str(tmp_path), lines, stations)
    journeys = lake.read_table(spark, FACT_JOURNEYS, str(tmp_path)).count()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        report.explain()
    assert len(re.findall(rf"hashpartitioning\(rental_id#\d+L, {journeys // 50 + 1}\)", out.getvalue())) == 2
    assert sum(r["distances_added"] for r in report.collect()) == lake.read_table(spark, DIM_JOURNEY_DISTANCES, str(tmp_path)).count()
