"""Lake writes shuffle no more than they need, with the same results."""

from __future__ import annotations

import contextlib
import io

from velolake.plans import lake_build
from velolake.schemas import DIM_JOURNEY_DISTANCES, FACT_JOURNEYS
from velolake.sources import lake, raw


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="simple")
    return out.getvalue()


def test_lake_files_keep_like_rows_together(spark, tiny, tmp_path):
    stations = raw.read_station_list(spark, tiny)
    lake_build.build_station_dim(spark, stations, str(tmp_path))
    lake_build.build_fact_journeys(spark, raw.read_journeys(spark, tiny), str(tmp_path))
    lake_build.build_journey_distances(spark, str(tmp_path))
    for spec in (FACT_JOURNEYS, DIM_JOURNEY_DISTANCES):
        for file in lake.read_table(spark, spec, str(tmp_path)).inputFiles():
            rows = [tuple(r) for r in spark.read.parquet(file).select(*spec.sort_by).collect()]
            assert spec.sort_by and rows == sorted(rows), file


def test_distances_are_computed_after_the_shuffle(spark, tiny):
    facts = lake_build.fact_table(raw.read_journeys(spark, tiny))
    stations = lake_build.station_dim_table(raw.read_station_list(spark, tiny))
    rows = lake.prepare_for_write(facts, DIM_JOURNEY_DISTANCES, lambda df: lake_build.distance_table(df, stations))
    plan = plan_of(rows)
    assert plan.index("BroadcastHashJoin") < plan.index("REBALANCE_PARTITIONS")
    expected = lake_build.distance_table(facts, stations)
    assert rows.select(*expected.columns).exceptAll(expected).isEmpty() and rows.count() == expected.count()
