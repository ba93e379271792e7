"""Checks that must fail on bad input, the warehouse load, and laws of the reports."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.test_lake_upkeep import line
from velolake import jobs, settings
from velolake.plans import quality, sketches, staging, warehouse
from velolake.plans.model import JourneyModel
from velolake.schemas import RAW_JOURNEY_SCHEMA, TABLES
from velolake.sources import raw


def _typed(spark, name, rows):
    spec = TABLES[name]
    schema = ", ".join(f"{c.name} {c.sql_type}" for c in spec.columns)
    return spark.createDataFrame(rows, schema)


def test_checks_fail_on_bad_tables(spark):
    empty = _typed(spark, "fact_journeys", [])
    row_with_null = ("x", None, 1, None, None, None)
    stations = _typed(spark, "dim_docking_stations", [row_with_null, row_with_null])
    counts = {r["table_name"]: tuple(r)[1:] for r in quality.record_counts({"fact_journeys": empty}).collect()}
    assert counts == {"fact_journeys": (0, False)}
    dups = {r["table_name"]: tuple(r)[1:] for r in quality.duplicate_rows({"fact_journeys": empty, "dim_docking_stations": stations}).collect()}
    assert dups == {"fact_journeys": (0, 0, True), "dim_docking_stations": (2, 1, False)}
    keys = quality.duplicate_keys({"dim_docking_stations": stations}).first()
    assert (keys["row_count"], keys["distinct_keys"], keys["passed"]) == (2, 1, False)


def test_load_rejects_violations_and_appends(spark):
    import datetime as dt

    location = settings.fresh_dir(spark, "warehouse-test")
    warehouse.reset_warehouse(spark, location, "wh_test")
    long_name = "n" * 256
    stations = _typed(spark, "dim_docking_stations", [("Jul-10", long_name, 1, 5, 51.5, -0.1)])
    fact_row = (1, 2, 600, 3, dt.datetime(2012, 1, 2, 8, 0), 4, dt.datetime(2012, 1, 2, 8, 10), 2012, 1, 2)
    facts = _typed(spark, "fact_journeys", [fact_row])
    bad_facts = _typed(spark, "fact_journeys", [(None,) + fact_row[1:]])
    report = {r["table_name"]: r for r in warehouse.load_warehouse(spark, {"dim_docking_stations": stations, "fact_journeys": facts}, "wh_test").collect()}
    assert report["dim_docking_stations"]["loaded"] is False
    assert report["dim_docking_stations"]["row_count"] == 0
    assert report["fact_journeys"]["loaded"] is True and report["fact_journeys"]["row_count"] == 1
    again = warehouse.load_warehouse(spark, {"fact_journeys": facts}, "wh_test").first()
    assert (again["row_count"], again["distinct_count"], again["duplicates_passed"]) == (2, 1, False)
    rejected = warehouse.load_warehouse(spark, {"fact_journeys": bad_facts}, "wh_test").first()
    assert (rejected["loaded"], rejected["rows_loaded"], rejected["row_count"]) == (False, 0, 2)


def test_quarantine_plus_facts_equal_lines(spark, odd):
    lines = raw.read_journeys(spark, odd)
    quarantined = staging.quarantine_rejected_journeys(lines)
    facts = staging.stage_journeys(lines)
    assert quarantined.count() + facts.count() == lines.count()
    reasons = {r["reason"] for r in quarantined.select("reason").distinct().collect()}
    assert reasons <= {"null_start", "unparsed_start", "before_cutoff", "duplicate"}


def test_sketches_within_tolerance(spark, odd):
    facts = JourneyModel.from_source(spark, odd).facts
    approx = {(r[0], r[1]): r["distinct_bikes"] for r in sketches.approx_distinct_bikes_per_month(facts).collect()}
    exact = {
        (r[0], r[1]): r[2]
        for r in facts.groupBy("rental_start_year", "rental_start_month").agg(F.count_distinct("bike_id")).collect()
    }
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v
    q = sketches.approx_duration_quantiles(facts).collect()
    for r in q:
        assert r["p50"] <= r["p90"] <= r["p99"]


def test_rentals_by_hour_weekday_sums_to_facts(spark, tiny):
    total = jobs.rentals_by_hour_weekday(spark, tiny).agg(F.sum("rentals")).first()[0]
    assert total == jobs.stage_journeys(spark, tiny).count()


@pytest.mark.parametrize("name", ["daily_demand_model", "station_demand_forecast"])
def test_models_beat_the_mean(spark, tiny, name):
    scored = getattr(jobs, name)(spark, tiny)
    label, pred = scored.columns[2 if name == "station_demand_forecast" else 1], scored.columns[3 if name == "station_demand_forecast" else 2]
    train_mean = scored.where("split = 'train'").agg(F.avg(label)).first()[0]
    test = scored.where("split = 'test'")
    model_err = test.agg(F.avg((F.col(label) - F.col(pred)) ** 2)).first()[0]
    mean_err = test.agg(F.avg((F.col(label) - F.lit(train_mean)) ** 2)).first()[0]
    assert test.count() > 0
    assert model_err < mean_err


def test_reports_from_stored_tables_equal_lazy_reports(spark, tiny):
    from velolake.plans import lake_build, reports
    from velolake.schemas import DIM_DAILY_WEATHER, DIM_JOURNEY_DISTANCES, FACT_JOURNEYS
    from velolake.sources import lake

    root = settings.fresh_dir(spark, "lake-test")
    lake_build.build_lake(
        spark, raw.read_journeys(spark, tiny), raw.read_station_list(spark, tiny), raw.read_weather_docs(spark, tiny), root
    )
    facts = lake.read_table(spark, FACT_JOURNEYS, root)
    stored = reports.distance_by_weather(
        reports.attach_distances(facts, lake.read_table(spark, DIM_JOURNEY_DISTANCES, root)),
        lake.read_table(spark, DIM_DAILY_WEATHER, root),
    ).collect()
    m = JourneyModel.from_source(spark, tiny)
    assert stored == reports.distance_by_weather(m.located(), m.weather).collect()
    assert reports.rentals_per_month(facts).collect() == reports.rentals_per_month(m.facts).collect()


def test_lines_are_sorted_out_as_they_are_counted_out(spark):
    starts = ("01/05/2012 08:00", "02/05/2012 08:00", "01/05/2011 08:00", "soon")
    made_up = [line(i % 7 or None, starts[i % 4], dt.datetime(2012, 6, 1 + i % 3)) for i in range(200)]
    lines = spark.createDataFrame(made_up, RAW_JOURNEY_SCHEMA)
    by_order = staging.quarantine_rejected_journeys(lines)
    rows = by_order.collect()
    # Whole lines are aggregated only for rentals with very many of them.
    final_plan = by_order._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "SortAggregate" not in final_plan
    with mock.patch.object(staging, "MAX_SORTED_LINES", 1):
        by_count = staging.quarantine_rejected_journeys(lines).collect()
    assert Counter(rows) == Counter(by_count) and len(rows) > lines.count() / 2
