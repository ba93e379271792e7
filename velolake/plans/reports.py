"""Demand, distance and weather reports over the star schema.

Every report takes DataFrames with the lake tables' columns, so it runs the
same over written lake tables, catalog tables or the lazy ``JourneyModel``.
Weather joins broadcast the weather dimension behind a size check; grouping
keys are low-cardinality (months, days, conditions) and aggregate map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velolake.functions.averages import exact_mean_one_place, truncated_mean_minutes
from velolake.operators.broadcast import bounded_broadcast
from velolake.schemas import FACT_COLUMNS


def _over_a_minute(facts: DataFrame) -> DataFrame:
    return facts.where(F.col("rental_duration_seconds") > 60)


def rentals_per_month(facts: DataFrame) -> DataFrame:
    """Rentals over 60 s and their truncated mean minutes per month number (years merged)."""
    return (
        _over_a_minute(facts)
        .groupBy("rental_start_month")
        .agg(
            F.count("rental_id").alias("rentals"),
            truncated_mean_minutes("rental_duration_seconds").alias("avg_duration_mins"),
        )
        .orderBy("rental_start_month")
    )


def rentals_per_month_exact(facts: DataFrame) -> DataFrame:
    """As ``rentals_per_month`` with the unrounded mean duration in minutes."""
    return (
        _over_a_minute(facts)
        .groupBy("rental_start_month")
        .agg(
            F.count("rental_id").alias("rentals"),
            F.avg(F.col("rental_duration_seconds") / 60.0).alias("avg_duration_mins"),
        )
        .orderBy("rental_start_month")
    )


def rentals_per_year_month(facts: DataFrame) -> DataFrame:
    """As ``rentals_per_month`` but per calendar year and month."""
    return (
        _over_a_minute(facts)
        .groupBy("rental_start_year", "rental_start_month")
        .agg(
            F.count("rental_id").alias("rentals"),
            truncated_mean_minutes("rental_duration_seconds").alias("avg_duration_mins"),
        )
        .orderBy("rental_start_year", "rental_start_month")
    )


def _weather(weather: DataFrame, *cols: str) -> DataFrame:
    return bounded_broadcast(weather.select(*cols))


def journeys_with_weather_on_day(located: DataFrame, weather: DataFrame, cols: list[str]) -> DataFrame:
    """Fact rows paired with every weather row of the same month and day (year ignored).

    A row without a match is kept once with NULL weather columns.
    """
    w = _weather(weather, F.col("month").alias("_w_month"), F.col("day_of_month").alias("_w_day"), *cols)
    cond = (located["rental_start_month"] == w["_w_month"]) & (located["rental_start_day"] == w["_w_day"])
    return located.join(w, cond, "left").drop("_w_month", "_w_day")


def journeys_with_weather_on_date(located: DataFrame, weather: DataFrame, cols: list[str]) -> DataFrame:
    """Fact rows paired with every weather row of the start's calendar date."""
    w = _weather(weather, F.col("date").alias("_w_date"), *cols)
    with_date = located.withColumn("_start_date", F.to_date("rental_start_date"))
    joined = with_date.join(w, with_date["_start_date"] == w["_w_date"], "left")
    return joined.drop("_w_date")


def distance_by_weather(located: DataFrame, weather: DataFrame) -> DataFrame:
    """Mean journey distance per month number and condition, weather joined on month and day.

    A fact row matching k weather rows counts k times; one matching none counts
    once under a NULL condition.  The mean is exact over the 2-place distances,
    rounded half up to one place.
    """
    joined = journeys_with_weather_on_day(
        located.select("rental_start_month", "rental_start_day", "journey_distance_km"), weather, ["conditions"]
    )
    return (
        joined.groupBy(F.col("rental_start_month").alias("rental_month"), F.col("conditions").alias("weather_condition"))
        .agg(exact_mean_one_place("journey_distance_km").alias("avg_distance_km"))
        .orderBy(F.col("rental_month").asc(), F.col("weather_condition").asc_nulls_last())
    )


def distance_by_weather_full_date(located: DataFrame, weather: DataFrame) -> DataFrame:
    """As ``distance_by_weather`` with weather joined on the full date, grouped by year too."""
    joined = journeys_with_weather_on_date(
        located.select("rental_start_date", "rental_start_year", "rental_start_month", "journey_distance_km"),
        weather,
        ["conditions"],
    )
    return (
        joined.groupBy(
            F.col("rental_start_year").alias("rental_year"),
            F.col("rental_start_month").alias("rental_month"),
            F.col("conditions").alias("weather_condition"),
        )
        .agg(exact_mean_one_place("journey_distance_km").alias("avg_distance_km"))
        .orderBy(
            F.col("rental_year").asc(), F.col("rental_month").asc(), F.col("weather_condition").asc_nulls_last()
        )
    )


def journeys_with_distance(located: DataFrame) -> DataFrame:
    """Each fact row with its distance (NULL when it has no distance row or a NULL km)."""
    return located.select(*FACT_COLUMNS, "journey_distance_km")


def journeys_with_weather(facts: DataFrame, weather: DataFrame) -> DataFrame:
    """Each fact row with the weather of its month and day, one row per matching weather row."""
    joined = journeys_with_weather_on_day(
        facts.select("rental_id", "rental_start_date", "rental_start_month", "rental_start_day"),
        weather,
        ["conditions", "avg_temp", "precipitation"],
    )
    return joined.select("rental_id", "rental_start_date", "conditions", "avg_temp", "precipitation")


def rentals_per_day(facts: DataFrame) -> DataFrame:
    """Daily journeys, total and mean duration (no duration filter)."""
    return facts.groupBy(F.to_date("rental_start_date").alias("rental_date")).agg(
        F.count(F.lit(1)).alias("rentals"),
        F.sum(F.col("rental_duration_seconds").cast("long")).alias("total_duration_seconds"),
        F.avg("rental_duration_seconds").alias("avg_duration_seconds"),
    )


def daily_rentals_with_weather(facts: DataFrame, weather: DataFrame) -> DataFrame:
    """Daily journey counts beside every weather row of that date."""
    daily = rentals_per_day(facts).select("rental_date", "rentals")
    w = _weather(weather, F.col("date").alias("_w_date"), "conditions", "avg_temp", "precipitation", "windspeed")
    return daily.join(w, daily["rental_date"] == w["_w_date"], "left").select(
        "rental_date", "rentals", "conditions", "avg_temp", "precipitation", "windspeed"
    )


def rentals_by_conditions(facts: DataFrame, weather: DataFrame) -> DataFrame:
    """Journey counts, mean duration and days per weather condition (full-date join)."""
    joined = journeys_with_weather_on_date(
        facts.select("rental_start_date", "rental_duration_seconds"), weather, ["conditions"]
    )
    return joined.groupBy("conditions").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.avg("rental_duration_seconds").alias("avg_duration_seconds"),
        F.count_distinct("_start_date").alias("days"),
    )


def rentals_by_temperature_band(daily_with_weather: DataFrame) -> DataFrame:
    """Average daily journeys per 5-degree band of daily mean temperature."""
    rows = daily_with_weather.where(F.col("avg_temp").isNotNull())
    return rows.groupBy((F.floor(F.col("avg_temp") / 5) * 5).cast("int").alias("band_low")).agg(
        F.count(F.lit(1)).alias("day_rows"),
        F.sum("rentals").alias("rentals"),
        (F.sum("rentals") / F.count(F.lit(1))).alias("avg_rentals_per_day"),
    )


def weather_demand_correlation(daily_with_weather: DataFrame) -> DataFrame:
    """Pearson correlation of daily journeys with temperature, rainfall and wind."""
    parts = []
    for measure in ("avg_temp", "precipitation", "windspeed"):
        both = daily_with_weather.where(F.col("rentals").isNotNull() & F.col(measure).isNotNull())
        x, y = F.col("rentals").cast("double"), F.col(measure)
        n = F.count(F.lit(1))
        parts.append(
            both.agg(
                n.alias("days"),
                F.when((n >= 2) & (F.stddev_pop(x) > 0) & (F.stddev_pop(y) > 0), F.corr(x, y)).alias(
                    "correlation"
                ),
            ).select(F.lit(measure).alias("measure"), "days", "correlation")
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def rentals_by_hour_weekday(time_dim: DataFrame) -> DataFrame:
    """Journeys per (weekday, hour) from the time dimension."""
    return time_dim.groupBy("weekday", "hour").agg(F.count(F.lit(1)).alias("rentals"))


def weekday_weekend_by_month(facts: DataFrame) -> DataFrame:
    """Average daily journeys on weekdays and on weekends within each month."""
    day = F.to_date("rental_start_date")
    day_type = F.when(F.dayofweek(day).isin(1, 7), F.lit("weekend")).otherwise(F.lit("weekday"))
    return (
        facts.groupBy("rental_start_year", "rental_start_month", day_type.alias("day_type"))
        .agg(F.count(F.lit(1)).alias("rentals"), F.count_distinct(day).alias("active_days"))
        .withColumn("rentals_per_day", F.col("rentals") / F.col("active_days"))
    )


def rolling_7day_rentals(daily: DataFrame) -> DataFrame:
    """Daily journeys with the trailing seven-calendar-day mean (missing days count 0).

    Each day's count is sent to itself and the six following dates, summed per
    target date and joined back to the days present: a shuffle aggregation
    with no global ordering, so no single task sees the whole series.
    """
    days = daily.select("rental_date", "rentals")
    spread = days.select("rental_date", "rentals", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("_k")).select(
        F.date_add("rental_date", F.col("_k")).alias("_target"), "rentals"
    )
    sums = spread.groupBy("_target").agg(F.sum("rentals").alias("_week"))
    return days.join(sums, days["rental_date"] == sums["_target"], "left").select(
        "rental_date", "rentals", (F.col("_week") / 7.0).alias("rolling_7day_avg")
    )


def month_over_month_change(facts: DataFrame) -> DataFrame:
    """Monthly journeys with the change from the immediately preceding calendar month."""
    monthly = facts.groupBy("rental_start_year", "rental_start_month").agg(F.count(F.lit(1)).alias("rentals"))
    prev = monthly.select(
        F.when(F.col("rental_start_month") == 12, F.col("rental_start_year") + 1)
        .otherwise(F.col("rental_start_year"))
        .alias("_y"),
        F.when(F.col("rental_start_month") == 12, F.lit(1)).otherwise(F.col("rental_start_month") + 1).alias("_m"),
        F.col("rentals").alias("previous_rentals"),
    )
    joined = monthly.join(
        prev, (monthly["rental_start_year"] == prev["_y"]) & (monthly["rental_start_month"] == prev["_m"]), "left"
    )
    return joined.select(
        "rental_start_year",
        "rental_start_month",
        "rentals",
        "previous_rentals",
        (100.0 * (F.col("rentals") - F.col("previous_rentals")) / F.col("previous_rentals")).alias("change_pct"),
    )


DURATION_BANDS = (
    # (band, lowest second, highest second) in ascending order; NULL is 'missing'.
    ("negative", None, -1),
    ("under_1m", 0, 60),
    ("1_to_30m", 61, 1800),
    ("30_to_60m", 1801, 3600),
    ("1_to_24h", 3601, 86400),
    ("over_24h", 86401, None),
)


def duration_band(c: str = "rental_duration_seconds"):
    d = F.col(c)
    expr = F.when(d.isNull(), F.lit("missing"))
    for band, low, high in DURATION_BANDS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (d >= low)
        if high is not None:
            cond = cond & (d <= high)
        expr = expr.when(cond, F.lit(band))
    return expr


def duration_band_by_month(facts: DataFrame) -> DataFrame:
    """Journeys per month in fixed duration bands, including invalid and missing durations."""
    return facts.groupBy("rental_start_year", "rental_start_month", duration_band().alias("band")).agg(
        F.count(F.lit(1)).alias("journeys")
    )


def weather_monthly_summary(weather: DataFrame) -> DataFrame:
    """Monthly weather: day rows, mean temperature, rainfall, wet and snow days."""
    return (
        weather.where(F.col("date").isNotNull())
        .groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("day_rows"),
            F.avg("avg_temp").alias("avg_temp"),
            F.sum("precipitation").alias("total_precipitation"),
            F.count_if(F.col("precipitation") > 0).alias("wet_days"),
            F.count_if(F.col("conditions").contains("Snow")).alias("snow_days"),
        )
    )


def monthly_distance_totals(distances: DataFrame) -> DataFrame:
    """Total and mean located distance per calendar month."""
    d = distances.where(F.col("journey_distance_km").isNotNull())
    return (
        d.groupBy("rental_start_year", "rental_start_month")
        .agg(F.count(F.lit(1)).alias("journeys"), F.sum("journey_distance_km").alias("total_km"))
        .withColumn("avg_km", F.col("total_km") / F.col("journeys"))
    )


def average_speed_by_month(located: DataFrame) -> DataFrame:
    """Straight-line speed per month: summed distance over summed riding hours."""
    kept = located.where(F.col("journey_distance_km").isNotNull() & (F.col("rental_duration_seconds") > 60))
    return kept.groupBy("rental_start_year", "rental_start_month").agg(
        F.count(F.lit(1)).alias("journeys"),
        (F.sum("journey_distance_km") / (F.sum(F.col("rental_duration_seconds").cast("long")) / 3600.0)).alias(
            "avg_speed_kmh"
        ),
    )


def attach_distances(facts: DataFrame, distances: DataFrame) -> DataFrame:
    """Fact rows with ``journey_distance_km`` from a stored distance table (left join on rental_id).

    For stored tables, where distances live in their own table.  When both
    tables are bucketed on ``rental_id`` with the same bucket count (as the
    warehouse tables are), Spark joins them bucket by bucket without a shuffle.
    """
    d = distances.select(F.col("rental_id").alias("_d_id"), "journey_distance_km")
    return facts.join(d, facts["rental_id"] == d["_d_id"], "left").drop("_d_id")
