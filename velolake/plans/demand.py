"""Demand models: daily journeys and hourly station departures from weather and calendar.

Both are Spark ML pipelines trained on the earlier part of the journey period
and evaluated on the later part (a time-ordered hold-out, so the model never
sees the days it is scored on).  Feature tables are built with Spark
aggregations and broadcast weather joins; training runs distributed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velolake.operators.broadcast import bounded_broadcast
from velolake.plans.mart import one_report_per_date
from velolake.plans.reports import rentals_per_day
from velolake.schemas import DEMAND_TRAINING
from velolake.settings import ensure_checkpoint_dir
from velolake.sources import lake

# Share of the journey period (by calendar time) used for training.
TRAIN_SHARE = 0.8

# Weather measures of a day that the models and the monthly trend use.
WEATHER_TERMS = ("temp", "precip", "wind", "rain", "snow")


def _saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved to the shared checkpoint folder (for tables read by several passes)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def daily_weather(weather: DataFrame) -> DataFrame:
    """One weather row per date: the mean of repeated reports (a re-fetched day counts once)."""
    return (
        weather.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(
            F.avg("avg_temp").alias("temp"),
            F.avg("precipitation").alias("precip"),
            F.avg("windspeed").alias("wind"),
            F.max(F.col("conditions").contains("Rain").cast("int")).alias("rain"),
            F.max(F.col("conditions").contains("Snow").cast("int")).alias("snow"),
        )
    )


def _split_date(days: DataFrame, col: str):
    """The date at TRAIN_SHARE of the span between the first and last date (one value)."""
    span = days.agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
    return span.select(
        F.date_add("_lo", (F.datediff("_hi", "_lo") * TRAIN_SHARE).cast("int")).alias("_split")
    ).first()["_split"]


def _calendar(date_col: str) -> list:
    d = F.col(date_col)
    return [
        F.dayofweek(d).alias("weekday"),
        F.month(d).alias("month"),
        F.dayofweek(d).isin(1, 7).cast("int").alias("weekend"),
    ]


def daily_demand_features(facts: DataFrame, weather: DataFrame) -> DataFrame:
    daily = rentals_per_day(facts).select("rental_date", "rentals")
    w = bounded_broadcast(daily_weather(weather))
    return daily.join(w, daily["rental_date"] == w["date"], "left").select(
        "rental_date",
        F.col("rentals").cast("double").alias("rentals"),
        *_calendar("rental_date"),
        *[F.col(c).cast("double").alias(c) for c in WEATHER_TERMS],
    )


def fill_missing_weather(marked: DataFrame) -> DataFrame:
    """Give unreported weather measures their mean over the training rows (0 if none reports it)."""
    measures = [c for c in WEATHER_TERMS if c in marked.columns]
    means = marked.where(F.col("split") == "train").agg(*[F.avg(c).alias(c) for c in measures]).first().asDict()
    return marked.na.fill({c: mean or 0.0 for c, mean in means.items()})


def _fit_predict(features: DataFrame, date_col: str, label: str, categorical: list[str], numeric: list[str]) -> DataFrame:
    split = F.lit(_split_date(features, date_col))
    marked = features.withColumn(
        "split", F.when(F.col(date_col) <= split, F.lit("train")).otherwise(F.lit("test"))
    )
    marked = fill_missing_weather(marked)
    encoders = [
        OneHotEncoder(inputCols=categorical, outputCols=[f"{c}_vec" for c in categorical], handleInvalid="keep")
    ]
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in categorical] + numeric, outputCol="features")
    model = Pipeline(
        stages=[*encoders, assembler, GBTRegressor(labelCol=label, featuresCol="features", maxIter=30, maxDepth=4, seed=7)]
    ).fit(marked.where(F.col("split") == "train"))
    return model.transform(marked)


def daily_demand_model(facts: DataFrame, weather: DataFrame) -> DataFrame:
    """Per day: actual journeys, the model's prediction and whether the day was trained on."""
    scored = _fit_predict(
        _saved(daily_demand_features(facts, weather)),
        "rental_date",
        "rentals",
        categorical=["weekday", "month"],
        numeric=["weekend", "temp", "precip", "wind", "rain", "snow"],
    )
    return scored.select(
        "rental_date", F.col("rentals").cast("long").alias("rentals"), F.col("prediction").alias("predicted_rentals"), "split"
    )


def demand_training_table(facts: DataFrame, weather: DataFrame) -> DataFrame:
    """Departures per station and date, with calendar, weather and the demand before that date.

    A station has a row for every date with weather from its first departure
    to the last one of any station, also where nothing departed.  The demand
    one and seven days before and the mean over the 28 days before cover all
    dates since the station's first departure and are NULL where there are
    none.  No value but ``departures`` depends on the date itself or later ones.
    """
    on = F.to_date("rental_start_date").alias("use_date")
    starts = facts.filter("start_station_id != 0").groupBy(F.col("start_station_id").alias("station_id"), on)
    starts = _saved(starts.agg(F.count("*").alias("departures")))
    reports = one_report_per_date(weather).select(F.col("date").alias("use_date"), "conditions", "avg_temp", "precipitation", "windspeed")
    reports = bounded_broadcast(reports)
    # Later dates than the last report can't get a row, nor do they count in an earlier one.
    ends = [df.agg(F.max("use_date")).first()[0] for df in (starts, reports)]
    last = F.lit(None if None in ends else min(ends)).cast("date")
    first = starts.groupBy("station_id").agg(F.min("use_date").alias("_first")).filter(F.col("_first") <= last)
    dates = first.select("station_id", F.explode(F.sequence("_first", last)).alias("use_date"))
    daily = dates.join(starts, ["station_id", "use_date"], "left").na.fill(0, ["departures"])
    # Without gaps between the dates, rows before are days before.
    past = Window.partitionBy("station_id").orderBy("use_date")
    earlier = {
        "departures_day_before": F.lag("departures", 1).over(past),
        "departures_week_before": F.lag("departures", 7).over(past),
        "mean_departures_28_days": F.avg("departures").over(past.rowsBetween(-28, -1)),
    }
    calendar = {"weekday": F.dayofweek("use_date"), "month": F.month("use_date")}
    return daily.withColumns(earlier).join(reports, "use_date").withColumns(calendar).select(*DEMAND_TRAINING.column_names)


def build_demand_training_set(facts: DataFrame, weather: DataFrame, root: str) -> DataFrame:
    """Write the demand training table to the lake, replacing what it held, and return it read back."""
    lake.write_table(demand_training_table(facts, weather), DEMAND_TRAINING, root)
    return lake.read_table(facts.sparkSession, DEMAND_TRAINING, root)


def station_hour_features(facts: DataFrame, weather: DataFrame) -> DataFrame:
    """Departures per station and start hour, zeros included, with calendar and weather.

    The grid is every hour of each day on which a station had departures (a
    fixed 24-fold expansion of the active station-days), so quiet hours enter
    the training data as zeros and the model learns the daily profile.
    """
    starts = facts.where(F.col("start_station_id").isNotNull() & F.col("rental_start_date").isNotNull())
    hourly = starts.groupBy(
        "start_station_id", F.date_trunc("hour", "rental_start_date").alias("window_start")
    ).agg(F.count(F.lit(1)).cast("double").alias("_n"))
    station_days = starts.select("start_station_id", F.to_date("rental_start_date").alias("date")).distinct()
    grid = station_days.select(
        "start_station_id", "date", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")
    ).withColumn("window_start", F.timestamp_add("HOUR", F.col("hour"), F.col("date").cast("timestamp_ntz")))
    counts = grid.join(hourly, ["start_station_id", "window_start"], "left").withColumn(
        "departures", F.coalesce(F.col("_n"), F.lit(0.0))
    )
    w = bounded_broadcast(daily_weather(weather))
    return counts.join(w, "date", "left").select(
        "start_station_id",
        "window_start",
        "date",
        "departures",
        "hour",
        *_calendar("date"),
        *[F.col(c).cast("double").alias(c) for c in ("temp", "precip", "wind")],
    )


def station_demand_forecast(facts: DataFrame, weather: DataFrame) -> DataFrame:
    """Per station and start hour: departures and the forecast from past journeys and weather.

    The station's own level enters as its mean departures per active hour over
    the training period (a per-station aggregate joined back), so the model
    scales to many stations without one feature per station.
    """
    # The grid is bounded by stations x days x 24 and read by the split, the
    # per-station rates, the encoder fit, the trees and the scoring: save it
    # once to the shared checkpoint folder rather than re-stage the journeys
    # for each pass.
    ensure_checkpoint_dir(facts.sparkSession)
    feats = station_hour_features(facts, weather).checkpoint(eager=True)
    split = F.lit(_split_date(feats, "date"))
    train_rate = (
        feats.where(F.col("date") <= split)
        .groupBy("start_station_id")
        .agg(F.avg("departures").alias("station_rate"))
    )
    with_rate = feats.join(train_rate, "start_station_id", "left").withColumn(
        "station_rate", F.coalesce(F.col("station_rate"), F.lit(1.0))
    )
    scored = _fit_predict(
        with_rate,
        "date",
        "departures",
        categorical=["hour", "weekday"],
        numeric=["station_rate", "weekend", "month", "temp", "precip", "wind"],
    )
    return scored.select(
        "start_station_id",
        "window_start",
        F.col("departures").cast("long").alias("departures"),
        F.col("prediction").alias("forecast_departures"),
        "split",
    )


def _daily_with_weather(facts: DataFrame, weather: DataFrame) -> DataFrame:
    daily = rentals_per_day(facts).where(F.col("rental_date").isNotNull()).select("rental_date", "rentals")
    w = bounded_broadcast(daily_weather(weather))
    return daily.join(w, daily["rental_date"] == w["date"], "left").select(
        "rental_date",
        F.col("rentals").cast("double").alias("rentals"),
        F.dayofweek("rental_date").cast("double").alias("weekday"),
        *[F.col(c).cast("double").alias(c) for c in WEATHER_TERMS],
    )


def weather_effects(daily: DataFrame) -> tuple[dict[str, float], dict[str, float]]:
    """Least-squares weather coefficients and the fitted days' mean of each measure.

    Daily journeys are regressed on an intercept, a linear trend (days since
    the first day), one indicator per weekday (all but the first present one)
    and the weather measures, over the days that report every measure.
    Measures without variation on those days are left out (their effect is
    nil).  The fit is exact ordinary least squares (normal equations, no
    regularisation) over one row per day.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    complete = daily.where(~F.greatest(*[F.col(c).isNull() for c in WEATHER_TERMS]))
    first = complete.agg(F.min("rental_date")).first()[0]
    if first is None:
        return {}, {}
    complete = complete.withColumn("trend", F.datediff("rental_date", F.lit(first)).cast("double"))
    spread = complete.agg(
        *[F.stddev_pop(c).alias(f"sd_{c}") for c in WEATHER_TERMS],
        *[F.avg(c).alias(f"mean_{c}") for c in WEATHER_TERMS],
        F.sort_array(F.collect_set("weekday")).alias("weekdays"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    terms = [c for c in WEATHER_TERMS if (spread[f"sd_{c}"] or 0.0) > 0.0]
    indicators = [f"_wd{int(d)}" for d in spread["weekdays"][1:]]
    if not terms or spread["n"] <= len(terms) + len(indicators) + 2:
        return {}, {}
    fit_rows = complete.withColumns(
        {name: (F.col("weekday") == float(name[3:])).cast("double") for name in indicators}
    )
    fit_rows = VectorAssembler(inputCols=["trend", *indicators, *terms], outputCol="features").transform(fit_rows)
    model = LinearRegression(
        labelCol="rentals", featuresCol="features", solver="normal", regParam=0.0, standardization=False
    ).fit(fit_rows)
    coefficients = model.coefficients.toArray()[-len(terms):]
    return (
        {c: float(b) for c, b in zip(terms, coefficients)},
        {c: float(spread[f"mean_{c}"]) for c in terms},
    )


def weather_adjusted_monthly_trend(facts: DataFrame, weather: DataFrame) -> DataFrame:
    """Per start month: journeys, the summed weather effect and journeys with it removed.

    A day's weather effect is the fitted change in journeys from its weather
    differing from the average weather of the fitted days; a day without a
    reported measure takes that measure's average (no effect from it).
    Subtracting the effect leaves the growth and calendar pattern as if every
    day had had average weather.  With too few days to fit, the effect and the
    adjusted journeys are NULL.
    """
    # One row per day, read by the fit several times: save it once rather than re-stage the journeys.
    daily = _saved(_daily_with_weather(facts, weather))
    betas, means = weather_effects(daily)
    effect = F.lit(0.0) if betas else F.lit(None).cast("double")
    for c, b in betas.items():
        effect = effect + F.lit(b) * (F.coalesce(F.col(c), F.lit(means[c])) - F.lit(means[c]))
    return (
        daily.withColumn("_effect", effect)
        .groupBy(F.year("rental_date").alias("rental_start_year"), F.month("rental_date").alias("rental_start_month"))
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.sum("rentals").cast("long").alias("rentals"),
            F.sum("_effect").alias("weather_effect"),
            (F.sum("rentals") - F.sum("_effect")).alias("weather_adjusted_rentals"),
        )
    )
