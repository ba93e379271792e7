"""Approximate aggregates for dashboards over very large fact tables.

HyperLogLog distinct counts and Greenwald-Khanna quantiles keep a small
fixed-size sketch per group, merged map-side, so their cost does not grow with
the number of distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A sketch has 2 to this power registers: counts are off by about 0.8%, and those of small sets are exact.
REGISTERS_LOG2 = 14
# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def approx_distinct_bikes_per_month(facts: DataFrame) -> DataFrame:
    return facts.groupBy("rental_start_year", "rental_start_month").agg(
        F.count(F.lit(1)).alias("journeys"),
        F.hll_sketch_estimate(F.hll_sketch_agg("bike_id", REGISTERS_LOG2)).alias("distinct_bikes"),
    )


def approx_duration_quantiles(facts: DataFrame) -> DataFrame:
    q = F.percentile_approx("rental_duration_seconds", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        facts.where(F.col("rental_duration_seconds").isNotNull())
        .groupBy("rental_start_year", "rental_start_month")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "rental_start_year",
            "rental_start_month",
            "n",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def approx_distinct_routes_per_station(facts: DataFrame) -> DataFrame:
    """Destinations per start station, counted exactly.

    A station has at most as many destinations as there are stations, so the
    distinct pairs stay few; a sketch is off by more than its error on small sets.
    """
    return (
        facts.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
        .groupBy("start_station_id")
        .agg(
            F.count(F.lit(1)).alias("journeys"),
            F.count_distinct("end_station_id").alias("destinations"),
        )
    )
