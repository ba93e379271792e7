"""Fleet reports: per-bicycle usage, staff relocations and idle time between rentals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velolake.functions.calendar import seconds_between
from velolake.operators.sequence import with_previous

# Each bicycle's rentals are ordered by start time, then rental id.
BIKE_ORDER = ["rental_start_date", "rental_id"]


def bike_usage(located: DataFrame) -> DataFrame:
    """Per bicycle: journeys, total duration and distance, first and last start."""
    return (
        located.where(F.col("bike_id").isNotNull())
        .groupBy("bike_id")
        .agg(
            F.count(F.lit(1)).alias("journeys"),
            F.sum(F.col("rental_duration_seconds").cast("long")).alias("total_duration_seconds"),
            F.sum("journey_distance_km").alias("total_distance_km"),
            F.min("rental_start_date").alias("first_start"),
            F.max("rental_start_date").alias("last_start"),
        )
    )


def _bike_sequence(facts: DataFrame) -> DataFrame:
    rides = facts.where(F.col("bike_id").isNotNull()).select(
        "bike_id", "rental_id", "rental_start_date", "rental_end_date", "start_station_id", "end_station_id"
    )
    return with_previous(rides, "bike_id", BIKE_ORDER, ["rental_id", "rental_end_date", "end_station_id"])


def bike_relocations(facts: DataFrame) -> DataFrame:
    """Consecutive rentals of a bicycle where the later starts away from where the earlier ended."""
    seq = _bike_sequence(facts)
    moved = (
        F.col("prev_exists")
        & F.col("prev_end_station_id").isNotNull()
        & (F.col("prev_end_station_id") != 0)
        & F.col("start_station_id").isNotNull()
        & (F.col("start_station_id") != 0)
        & (F.col("prev_end_station_id") != F.col("start_station_id"))
    )
    return seq.where(moved).select(
        "bike_id",
        F.col("prev_rental_id").alias("from_rental_id"),
        F.col("rental_id").alias("to_rental_id"),
        F.col("prev_end_station_id").alias("from_station_id"),
        F.col("start_station_id").alias("to_station_id"),
        seconds_between("rental_start_date", "prev_rental_end_date").alias("gap_seconds"),
    )


def bike_idle_gaps(facts: DataFrame) -> DataFrame:
    """Per bicycle: journeys and the idle seconds between one rental's end and the next start."""
    seq = _bike_sequence(facts)
    gap = F.when(F.col("prev_exists"), seconds_between("rental_start_date", "prev_rental_end_date"))
    return (
        seq.withColumn("_gap", gap)
        .groupBy("bike_id")
        .agg(
            F.count(F.lit(1)).alias("journeys"),
            F.count("_gap").alias("gaps"),
            F.avg("_gap").alias("mean_idle_seconds"),
            F.max("_gap").alias("max_idle_seconds"),
        )
    )
