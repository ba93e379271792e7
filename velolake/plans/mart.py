"""Wide tables made of the star schema, for readers who want no joins of their own."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velolake.operators.broadcast import bounded_broadcast
from velolake.operators.dedup import first_per_key
from velolake.operators.stations import locate_journeys
from velolake.plans import reports
from velolake.plans.network import station_pair_distances
from velolake.schemas import DIM_DAILY_WEATHER, DIM_DOCKING_STATIONS, FACT_JOURNEYS, JOURNEY_MART, JOURNEY_SUMMARY
from velolake.settings import fresh_dir
from velolake.sources import lake


def one_report_per_date(weather: DataFrame) -> DataFrame:
    """The weather of each date; of several reports, the one that sorts first by the table's columns in their order."""
    columns = [c for c in DIM_DAILY_WEATHER.column_names if c != "date"]
    return first_per_key(weather.filter("date is not null").select("date", *columns), "date", columns)


def journey_mart_table(facts: DataFrame, stations: DataFrame, weather: DataFrame) -> DataFrame:
    """One row per journey with calendar, station names, distance and the weather of its date.

    A station listed on several lines has the name of the line that sorts
    first by latitude, longitude and name; a date reported several times has
    the report that sorts first by the weather table's columns in their order.
    So no journey is lost or multiplied.
    """
    lines = stations.filter("docking_station_id is not null")
    one_line = first_per_key(lines, "docking_station_id", ["docking_station_latitude", "docking_station_longitude", "docking_station_name"])
    names = bounded_broadcast(one_line.select(F.col("docking_station_id").alias("_id"), F.col("docking_station_name").alias("_name")))
    days = bounded_broadcast(one_report_per_date(weather).select(F.col("date").alias("_date"), "conditions", "avg_temp", "precipitation", "windspeed"))

    journeys = locate_journeys(facts, stations)
    for end in ("start", "end"):
        name = names.select(F.col("_id").alias(f"_{end}"), F.col("_name").alias(f"{end}_station_name"))
        journeys = journeys.join(name, F.col(f"{end}_station_id") == F.col(f"_{end}"), "left")
    journeys = journeys.join(days, F.to_date("rental_start_date") == F.col("_date"), "left")
    calendar = {"weekday": F.dayofweek("rental_start_date"), "hour": F.hour("rental_start_date")}
    return journeys.withColumns(calendar).select(*JOURNEY_MART.column_names)


def build_journey_mart(facts: DataFrame, stations: DataFrame, weather: DataFrame, root: str) -> DataFrame:
    """Write the journey mart to the lake, replacing what it held, and return it read back."""
    lake.write_table(journey_mart_table(facts, stations, weather), JOURNEY_MART, root)
    return lake.read_table(facts.sparkSession, JOURNEY_MART, root)


def journey_summary_table(mart: DataFrame) -> DataFrame:
    """Journeys, bikes, duration and distance by month, start station and conditions, with every subtotal.

    ``by_month``, ``by_station`` and ``by_conditions`` tell what a row is
    grouped by; the columns of the others are NULL, while NULL within a used
    one is a value like any other.  Bikes are counted exactly: journeys are
    first summed per bike in every grouping, so that neither the grand total
    nor a busy station becomes one task.
    """
    month, station, conditions = ["rental_start_year", "rental_start_month"], ["start_station_id"], ["conditions"]
    attributes = [*month, *station, *conditions]
    measures = {"journeys": F.count("*"), "total_duration_seconds": F.sum("rental_duration_seconds"), "total_distance_km": F.sum("journey_distance_km")}
    sums = [F.sum(name).alias(name) for name in measures]
    finest = mart.groupBy(*attributes, "bike_id").agg(*[value.alias(name) for name, value in measures.items()])
    groupings = [m + s + c + ["bike_id"] for m in (month, []) for s in (station, []) for c in (conditions, [])]
    used = {"by_month": month, "by_station": station, "by_conditions": conditions}
    flags = [(F.grouping(columns[0]) == 0).alias(name) for name, columns in used.items()]
    per_bike = finest.groupingSets(groupings, *attributes, "bike_id").agg(*flags, *sums)
    summary = per_bike.groupBy(*used, *attributes).agg(F.count("bike_id").alias("bikes"), *sums)
    return summary.select(*JOURNEY_SUMMARY.column_names)


def build_dashboard_summary(facts: DataFrame, stations: DataFrame, weather: DataFrame, root: str) -> DataFrame:
    """Write the summary of the journey mart to the lake, replacing what it held, and return it read back."""
    lake.write_table(journey_summary_table(journey_mart_table(facts, stations, weather)), JOURNEY_SUMMARY, root)
    return lake.read_table(facts.sparkSession, JOURNEY_SUMMARY, root)


def route_distance_lookup_join(distances: DataFrame, stations: DataFrame) -> DataFrame:
    """Each located journey's distance from the station pair lookup, beside the one computed for it.

    The lookup is stored first, as it would be for many uses, and joined on the
    pair of stations.  Pairs that it lacks, such as round trips, give NULL.
    """
    spark = distances.sparkSession
    folder = fresh_dir(spark, "station-pairs")
    station_pair_distances(stations).write.parquet(folder)
    pairs = spark.read.parquet(folder).select(
        F.col("from_station_id").alias("start_station_id"), F.col("to_station_id").alias("end_station_id"), F.col("distance_km").alias("lookup_distance_km")
    )
    computed = F.col("journey_distance_km").alias("computed_distance_km")
    return distances.join(pairs, ["start_station_id", "end_station_id"], "left").select(
        "rental_id", "start_station_id", "end_station_id", "lookup_distance_km", computed
    )


def lake_reports(spark: SparkSession, root: str) -> DataFrame:
    """Monthly rentals and distance by weather from the stored tables of a lake, which stays as it is."""
    facts, stations, weather = (lake.read_table(spark, spec, root) for spec in (FACT_JOURNEYS, DIM_DOCKING_STATIONS, DIM_DAILY_WEATHER))
    monthly = reports.rentals_per_month(facts).withColumnRenamed("rental_start_month", "month")
    by_weather = reports.distance_by_weather(locate_journeys(facts, stations), weather).withColumnRenamed("rental_month", "month")
    parts = [r.withColumn("report", F.lit(name)) for name, r in (("rentals_per_month", monthly), ("distance_by_weather", by_weather))]
    both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return both.select("report", "month", "weather_condition", "rentals", "avg_duration_mins", "avg_distance_km")
