"""Physical-plan checks: no Python evaluation, broadcast dimension joins, pruned scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from velolake import jobs

REPORTS = [
    "rentals_per_month",
    "distance_by_weather",
    "distance_by_weather_full_date",
    "journeys_with_distance",
    "journeys_with_weather",
    "daily_rentals_with_weather",
    "station_flows",
    "station_dock_utilisation",
    "station_rebalancing_needs",
    "route_counts",
    "bike_usage",
    "quarantine_rejected_journeys",
    "journey_duration_outliers",
]

DIMENSION_JOINS = [
    "distance_by_weather",
    "distance_by_weather_full_date",
    "journeys_with_distance",
    "journeys_with_weather",
    "daily_rentals_with_weather",
    "station_dock_utilisation",
    "station_rebalancing_needs",
    "bike_usage",
]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_evaluation(spark, tiny, name):
    plan = _plan(getattr(jobs, name)(spark, tiny))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan, (name, node)


@pytest.mark.parametrize("name", DIMENSION_JOINS)
def test_dimension_joins_are_broadcast(spark, tiny, name):
    plan = _plan(getattr(jobs, name)(spark, tiny))
    assert "BroadcastHashJoin" in plan, name
    assert "SortMergeJoin" not in plan, name
    assert "ShuffledHashJoin" not in plan, name


def test_report_scan_reads_only_needed_columns(spark, tiny):
    plan = _plan(jobs.rentals_per_month(spark, tiny))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas, plan
    for line in schemas:
        for unused in ("start_station_name", "end_station_name", "source_file", "arrived_at"):
            assert unused not in line, line
