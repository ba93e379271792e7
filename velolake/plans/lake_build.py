"""The lake build: three raw inputs to the five star-schema tables.

Each ``*_table`` function is a pure transform; ``build_*`` functions write the
table to the lake, replacing what it held, and return it read back.  The fact
table is written first and the time dimension is derived from the written
fact rows, so the journey staging (the only fact-sized shuffle) runs once per
build; distances are derived from the written fact and station tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velolake.functions.calendar import time_attributes
from velolake.functions.parsing import parse_leading_date
from velolake.operators.stations import locate_journeys
from velolake.plans.staging import stage_journeys, with_start_parts
from velolake.schemas import (
    DIM_DAILY_WEATHER,
    DIM_DOCKING_STATIONS,
    DIM_JOURNEY_DISTANCES,
    DIM_TIME,
    FACT_JOURNEYS,
    STAR_SCHEMA,
    TableSpec,
)
from velolake.settings import DEFAULT_CUTOFF
from velolake.sources import lake


def station_dim_table(station_lines: DataFrame) -> DataFrame:
    """The station list renamed into the dimension: no filtering, trimming or dedup."""
    return station_lines.select(
        F.col("go_live").alias("docking_station_live_date"),
        F.col("docking_station").alias("docking_station_name"),
        F.col("docking_station_id").cast("int"),
        F.col("docking_points").cast("int"),
        F.col("latitude").cast("double").alias("docking_station_latitude"),
        F.col("longitude").cast("double").alias("docking_station_longitude"),
    )


def fact_table(journey_lines: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Fact rows: exactly the staged journeys, one per rental id."""
    return stage_journeys(journey_lines, cutoff)


def time_dim_table(facts: DataFrame, monday_first: bool = False, distinct: bool = False) -> DataFrame:
    """Calendar attributes of every journey start (one row per fact row).

    ``distinct`` keeps one row per start minute, which makes the table a join
    target; ``monday_first`` numbers weekdays Monday = 1 .. Sunday = 7.
    """
    starts = facts.select("rental_start_date")
    if distinct:
        starts = starts.distinct()
    return starts.select(*time_attributes("rental_start_date", monday_first))


def distance_table(facts: DataFrame, stations: DataFrame, same_point_km: float | None = None) -> DataFrame:
    """Distance rows: located journeys with both ends' coordinates and the km."""
    located = locate_journeys(facts, stations, same_point_km=same_point_km)
    return located.where("has_distance").select(*DIM_JOURNEY_DISTANCES.column_names)


def weather_dim_table(weather_docs: DataFrame) -> DataFrame:
    """One row per element of every document's ``days`` list (empty or NULL lists give none)."""
    days = weather_docs.select(F.explode("days").alias("d"))
    date = parse_leading_date(F.col("d.datetime"))
    return days.select(
        date.alias("date"),
        F.year(date).alias("year"),
        F.month(date).alias("month"),
        F.dayofmonth(date).alias("day_of_month"),
        F.col("d.conditions").alias("conditions"),
        F.col("d.description").alias("description"),
        F.col("d.temp").alias("avg_temp"),
        F.col("d.tempmin").alias("min_temp"),
        F.col("d.tempmax").alias("max_temp"),
        F.col("d.precip").alias("precipitation"),
        F.col("d.windspeed").alias("windspeed"),
        F.col("d.sunrise").alias("sunrise"),
        F.col("d.sunset").alias("sunset"),
    )


def _write_and_read(
    spark: SparkSession,
    df: DataFrame,
    spec: TableSpec,
    root: str,
    derive: Callable[[DataFrame], DataFrame] | None = None,
    by_count: bool = False,
) -> DataFrame:
    """Write a table of the star schema and note it, so that a build which stops after it can be resumed.

    Tables that come later in the build may derive from this one, so they count as unwritten again.
    """
    earlier = [t.name for t in STAR_SCHEMA[: STAR_SCHEMA.index(spec)]]
    written = [name for name in lake.unfinished_progress(spark, root) if name in earlier]
    lake.note_progress(spark, root, written)
    lake.write_table(df, spec, root, derive=derive, by_count=by_count)
    lake.note_progress(spark, root, [*written, spec.name])
    return lake.read_table(spark, spec, root)


def build_station_dim(spark: SparkSession, station_lines: DataFrame, root: str) -> DataFrame:
    return _write_and_read(spark, station_dim_table(station_lines), DIM_DOCKING_STATIONS, root)


def build_fact_journeys(
    spark: SparkSession, journey_lines: DataFrame, root: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    # The day follows from the start, so it need not be shuffled.
    facts = fact_table(journey_lines, cutoff).drop("rental_start_day")
    return _write_and_read(spark, facts, FACT_JOURNEYS, root, derive=with_start_parts)


def build_time_dim(spark: SparkSession, root: str) -> DataFrame:
    """The time dimension from the written fact table."""
    facts = lake.read_table(spark, FACT_JOURNEYS, root)
    return _write_and_read(spark, facts.select("rental_start_date"), DIM_TIME, root, derive=time_dim_table)


def build_journey_distances(spark: SparkSession, root: str) -> DataFrame:
    """Distances from the written fact and station tables, read back from the lake."""
    facts = lake.read_table(spark, FACT_JOURNEYS, root)
    stations = lake.read_table(spark, DIM_DOCKING_STATIONS, root)
    # Stored journeys lie in order of their start, so a few compressed bytes hold very many of them.
    return _write_and_read(spark, facts, DIM_JOURNEY_DISTANCES, root, derive=lambda rows: distance_table(rows, stations), by_count=True)


def build_weather_dim(spark: SparkSession, weather_docs: DataFrame, root: str) -> DataFrame:
    return _write_and_read(spark, weather_dim_table(weather_docs), DIM_DAILY_WEATHER, root)


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """(table_name, row_count) of the five lake tables, one scan each."""
    parts = [
        lake.read_table(spark, spec, root).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(spec.name).alias("table_name"), "row_count"
        )
        for spec in STAR_SCHEMA
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def control_totals(spark: SparkSession, root: str, tables: Iterable[TableSpec] = STAR_SCHEMA) -> DataFrame:
    """Rows and a control total per lake table, year and month, to compare with the sender's figures.

    The month is that of the journey's start or of the weather; the station
    table and undated weather have none.  ``control_total`` sums one telling
    column per table and is NULL where that column holds no value.
    """
    start = ("rental_start_year", "rental_start_month")
    summed = {
        DIM_DOCKING_STATIONS: (None, None, "docking_points"),
        FACT_JOURNEYS: (*start, "rental_duration_seconds"),
        DIM_TIME: ("year", "month", "hour"),
        DIM_JOURNEY_DISTANCES: (*start, "journey_distance_km"),
        DIM_DAILY_WEATHER: ("year", "month", "avg_temp"),
    }
    parts = []
    for spec in tables:
        year, month, value = summed[spec]
        month_of = [(F.col(c) if c else F.lit(None)).cast("int").alias(name) for c, name in ((year, "year"), (month, "month"))]
        rows = lake.read_table(spark, spec, root).select(F.lit(spec.name).alias("table_name"), *month_of, F.col(value).alias("_value"))
        totals = F.count("*").alias("row_count"), F.sum("_value").cast("double").alias("control_total")
        parts.append(rows.groupBy("table_name", "year", "month").agg(*totals))
    return reduce(DataFrame.unionByName, parts)


def build_lake(
    spark: SparkSession,
    journey_lines: DataFrame,
    station_lines: DataFrame,
    weather_docs: DataFrame,
    root: str,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Write all five lake tables, replacing earlier contents; report row counts."""
    return _write_tables(spark, journey_lines, station_lines, weather_docs, root, cutoff, written=[])


def resume_lake_build(
    spark: SparkSession,
    journey_lines: DataFrame,
    station_lines: DataFrame,
    weather_docs: DataFrame,
    root: str,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Finish a lake build over the same inputs that stopped part-way.

    Tables that the stopped build had finished are kept.  All others are
    written anew, whether they are missing, hold partial files or stem from an
    older build, so the lake ends exactly as after one complete build.  If the
    last build was not stopped, the whole lake is built.
    """
    written = lake.unfinished_progress(spark, root)
    return _write_tables(spark, journey_lines, station_lines, weather_docs, root, cutoff, written)


def _write_tables(
    spark: SparkSession,
    journey_lines: DataFrame,
    station_lines: DataFrame,
    weather_docs: DataFrame,
    root: str,
    cutoff: str,
    written: list[str],
) -> DataFrame:
    """Write the tables not yet ``written``; each is noted as soon as it is complete."""
    steps = {
        DIM_DOCKING_STATIONS.name: lambda: build_station_dim(spark, station_lines, root),
        FACT_JOURNEYS.name: lambda: build_fact_journeys(spark, journey_lines, root, cutoff),
        DIM_TIME.name: lambda: build_time_dim(spark, root),
        DIM_JOURNEY_DISTANCES.name: lambda: build_journey_distances(spark, root),
        DIM_DAILY_WEATHER.name: lambda: build_weather_dim(spark, weather_docs, root),
    }
    lake.note_progress(spark, root, written)
    for name, build in steps.items():
        if name not in written:
            build()
    lake.note_progress(spark, root, None)
    return table_row_counts(spark, root)
