"""Data-quality profiles of the raw inputs and the lake tables.

These reports explain what the staging drops or distrusts: unparseable
values, late files, durations that disagree with the clock, calendar days
without weather and days reported twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velolake.functions.calendar import exact_seconds_between, seconds_between
from velolake.functions.parsing import is_unparsed, parse_int, parse_wallclock
from velolake.operators.broadcast import bounded_broadcast
from velolake.settings import ensure_checkpoint_dir


def duration_mismatch(facts: DataFrame, tolerance_seconds: int = 120) -> DataFrame:
    """Fact rows whose recorded duration differs from end minus start by more than the tolerance."""
    elapsed = seconds_between("rental_end_date", "rental_start_date")
    rows = facts.where(
        F.col("rental_duration_seconds").isNotNull()
        & F.col("rental_start_date").isNotNull()
        & F.col("rental_end_date").isNotNull()
    ).select("rental_id", "rental_duration_seconds", elapsed.alias("elapsed_seconds"))
    diff = F.col("rental_duration_seconds").cast("long") - F.col("elapsed_seconds")
    return rows.withColumn("difference_seconds", diff).where(F.abs(F.col("difference_seconds")) > tolerance_seconds)


def source_file_profile(journey_lines: DataFrame) -> DataFrame:
    """Per delivered extract file: lines, distinct rentals, parse failures, start range, first arrival."""
    start = parse_wallclock("start_date")
    lines = journey_lines.select(
        "source_file",
        "rental_id",
        "arrived_at",
        F.col("start_date").isNull().alias("_null_start"),
        is_unparsed("start_date", start).alias("_bad_start"),
        is_unparsed("duration", parse_int("duration")).alias("_bad_duration"),
        start.alias("_start"),
    )
    return lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("rental_id").alias("distinct_rental_ids"),
        F.count_if("_null_start").alias("null_start"),
        F.count_if("_bad_start").alias("unparsed_start"),
        F.count_if("_bad_duration").alias("bad_duration"),
        F.min("_start").alias("min_start"),
        F.max("_start").alias("max_start"),
        F.min("arrived_at").alias("first_arrived_at"),
    )


def late_arrival_report(journey_lines: DataFrame, late_days: int = 30) -> DataFrame:
    """Per start month, how many lines landed more than ``late_days`` after the journey began."""
    start = parse_wallclock("start_date")
    lines = journey_lines.select(start.alias("_start"), "arrived_at").where(F.col("_start").isNotNull())
    lag_days = exact_seconds_between(F.col("arrived_at"), F.col("_start")).cast("double") / 86400.0
    return (
        lines.withColumn("_lag", lag_days)
        .groupBy(F.year("_start").alias("start_year"), F.month("_start").alias("start_month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("_lag") > late_days).alias("late_lines"),
            F.max("_lag").alias("max_lag_days"),
        )
    )


def weather_coverage_gaps(facts: DataFrame, weather: DataFrame) -> DataFrame:
    """Calendar dates of the journey period that have no weather row, with their journeys.

    The period's dates are generated from the first and last start (one row
    per calendar day, bounded by the span, not by the data volume).
    """
    days = facts.select(F.to_date("rental_start_date").alias("date"))
    daily = days.groupBy("date").agg(F.count(F.lit(1)).alias("journeys"))
    span = days.agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    calendar = span.select(F.explode(F.sequence("_lo", "_hi")).alias("date")).where(F.col("date").isNotNull())
    covered = bounded_broadcast(weather.where(F.col("date").isNotNull()).select("date").distinct())
    missing = calendar.join(covered, "date", "left_anti")
    return missing.join(daily, "date", "left").select(
        "date", F.coalesce(F.col("journeys"), F.lit(0)).alias("journeys")
    )


def weather_day_conflicts(weather: DataFrame) -> DataFrame:
    """Weather dates reported more than once and how far the reports disagree."""
    return (
        weather.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("conditions").alias("distinct_conditions"),
            F.min("avg_temp").alias("min_avg_temp"),
            F.max("avg_temp").alias("max_avg_temp"),
        )
        .where(F.col("rows") >= 2)
    )


def journey_duration_outliers(
    facts: DataFrame,
    factor: float = 3.0,
    min_excess_seconds: int = 3600,
) -> DataFrame:
    """Journeys lasting far longer than is usual on their route (start and end station).

    A route's usual duration is the approximate median of its positive
    durations (``percentile_approx``, a fixed-size mergeable sketch per route,
    combined map-side, so a route holding a large share of all journeys costs
    one partial sketch per map task).  A journey is an outlier when it lasts over
    ``factor`` times the median and at least ``min_excess_seconds`` beyond it
    -- the pattern of a bike not docked properly, kept overnight or lost.  A
    route's only journey is its own median and so never an outlier.

    The per-route figures are bounded by the station pairs and meet the
    journeys through a size-checked broadcast; the narrow journey rows are
    saved once to the shared checkpoint folder for the two passes, so the
    staging runs once.
    """
    timed = facts.where(
        F.col("start_station_id").isNotNull()
        & F.col("end_station_id").isNotNull()
        & (F.col("rental_duration_seconds") > 0)
    ).select(
        "rental_id", "bike_id", "start_station_id", "end_station_id", "rental_start_date", "rental_duration_seconds"
    )
    ensure_checkpoint_dir(facts.sparkSession)
    timed = timed.checkpoint(eager=True)
    routes = timed.groupBy(F.col("start_station_id").alias("_s"), F.col("end_station_id").alias("_e")).agg(
        F.count(F.lit(1)).alias("route_journeys"),
        F.percentile_approx("rental_duration_seconds", 0.5).cast("long").alias("route_median_seconds"),
    )
    routes = bounded_broadcast(routes)
    joined = timed.join(
        routes, (timed["start_station_id"] == routes["_s"]) & (timed["end_station_id"] == routes["_e"]), "inner"
    )
    excess = F.col("rental_duration_seconds").cast("long") - F.col("route_median_seconds")
    return joined.where(
        (F.col("rental_duration_seconds") > F.lit(factor) * F.col("route_median_seconds"))
        & (excess >= min_excess_seconds)
    ).select(
        "rental_id",
        "bike_id",
        "start_station_id",
        "end_station_id",
        "rental_start_date",
        "rental_duration_seconds",
        "route_journeys",
        "route_median_seconds",
        excess.alias("excess_seconds"),
    )
