"""Docking-station resolution and journey location.

A station id can be listed on several lines with different coordinates.  Every
distance uses one line per id: the one whose (latitude, longitude) sorts first
ascending with NULLs last.  The resolved list does not grow with the journey
volume (about a thousand stations), so journeys meet it through a
size-checked broadcast join and no fact-sized shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velolake.functions.geo import great_circle_km, is_located
from velolake.operators.broadcast import bounded_broadcast
from velolake.operators.dedup import first_per_key


def resolve_stations(stations: DataFrame) -> DataFrame:
    """One (station_id, lat, lon) row per station id of the station dimension."""
    coords = stations.select(
        F.col("docking_station_id").alias("station_id"),
        F.col("docking_station_latitude").alias("lat"),
        F.col("docking_station_longitude").alias("lon"),
    ).where(F.col("station_id").isNotNull())
    return first_per_key(coords, "station_id", ["lat", "lon"])


def locate_journeys(
    facts: DataFrame, stations: DataFrame, same_point_km: float | None = None
) -> DataFrame:
    """Fact rows with both ends' coordinates, a located flag and the distance.

    ``has_distance`` marks the rows the distance table holds: end station > 0,
    both ids listed, and id, station ids, start date parts and all four
    coordinates present and not NaN.  ``journey_distance_km`` is NULL on every
    other row.  Two broadcast lookups replace the self-join of two located
    halves, so the fact table is scanned once and never shuffled here.
    """
    resolved = bounded_broadcast(resolve_stations(stations))
    start = resolved.select(
        F.col("station_id").alias("_s_id"), F.col("lat").alias("start_lat"), F.col("lon").alias("start_lon")
    )
    end = resolved.select(
        F.col("station_id").alias("_e_id"), F.col("lat").alias("end_lat"), F.col("lon").alias("end_lon")
    )
    located = facts.join(start, facts["start_station_id"] == start["_s_id"], "left").join(
        end, facts["end_station_id"] == end["_e_id"], "left"
    )
    complete = (
        (F.col("end_station_id") > 0)
        & F.col("_s_id").isNotNull()
        & F.col("_e_id").isNotNull()
        & F.col("rental_id").isNotNull()
        & F.col("rental_start_year").isNotNull()
        & F.col("rental_start_month").isNotNull()
        & F.col("rental_start_day").isNotNull()
        & is_located("start_lat", "start_lon")
        & is_located("end_lat", "end_lon")
    )
    distance = great_circle_km("start_lat", "start_lon", "end_lat", "end_lon", same_point_km=same_point_km)
    return located.withColumns(
        {
            "has_distance": F.coalesce(complete, F.lit(False)),
            "journey_distance_km": F.when(complete, distance),
        }
    ).drop("_s_id", "_e_id")
