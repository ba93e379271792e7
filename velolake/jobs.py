"""Ready-to-run jobs: each takes a Spark session and a source folder.

A source folder holds the three raw inputs as Parquet tables named
``journeys``, ``docking_stations`` and ``weather_docs``.  Each job reads what
it needs, runs one plan and returns the resulting DataFrame -- lazily where
the job only reports, after writing where the job builds or loads tables.
Jobs that write put their tables below the lake root (``velolake.lake.root``
if set, else a fresh folder below ``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velolake import settings
from velolake.plans import (
    concurrency,
    fleet,
    incremental,
    lake_build,
    mart,
    network,
    profiling,
    quality,
    rebalancing,
    reports,
    sketches,
    staging,
    station_groups,
    warehouse,
)
from velolake.plans.model import JourneyModel
from velolake.schemas import FACT_JOURNEYS, STAR_SCHEMA
from velolake.sources import lake, layouts, raw


def _model(spark: SparkSession, source_dir: str) -> JourneyModel:
    """Tables of the lake that ``velolake.lake.root`` names, if it is built; else staged from the source."""
    root = _built_lake(spark)
    return JourneyModel.from_lake(spark, source_dir, root) if root else JourneyModel.from_source(spark, source_dir)


def _built_lake(spark: SparkSession) -> str | None:
    root = spark.conf.get(settings.LAKE_ROOT_CONF, None)
    return root if root and all(lake.is_complete(spark, spec, root) for spec in STAR_SCHEMA) else None


# ---- staging and the lake build -------------------------------------------


def stage_journeys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parsed, cut-off journey lines with one row per rental id."""
    return staging.stage_journeys(raw.read_journeys(spark, source_dir))


def stage_journeys_multi_format(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging that accepts several start and end time layouts."""
    return staging.stage_journeys_multi_format(raw.read_journeys(spark, source_dir))


def build_station_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the station dimension to the lake and return it read back."""
    return lake_build.build_station_dim(spark, raw.read_station_list(spark, source_dir), settings.lake_root(spark))


def build_fact_journeys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the journey fact table (partitioned by start year and month) and return it."""
    return lake_build.build_fact_journeys(spark, raw.read_journeys(spark, source_dir), settings.lake_root(spark))


def build_time_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the fact table, derive the time dimension from it, write and return it."""
    root = settings.lake_root(spark)
    lake_build.build_fact_journeys(spark, raw.read_journeys(spark, source_dir), root)
    return lake_build.build_time_dim(spark, root)


def build_journey_distances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write fact and station tables, derive distances from them, write and return them."""
    root = settings.lake_root(spark)
    lake_build.build_station_dim(spark, raw.read_station_list(spark, source_dir), root)
    lake_build.build_fact_journeys(spark, raw.read_journeys(spark, source_dir), root)
    return lake_build.build_journey_distances(spark, root)


def build_weather_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flatten weather documents into the weather dimension, write and return it."""
    return lake_build.build_weather_dim(spark, raw.read_weather_docs(spark, source_dir), settings.lake_root(spark))


def _build_all(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    return lake_build.build_lake(
        spark,
        raw.read_journeys(spark, source_dir),
        raw.read_station_list(spark, source_dir),
        raw.read_weather_docs(spark, source_dir),
        root,
    )


def build_lake(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build all five lake tables and report their row counts."""
    return _build_all(spark, source_dir, settings.lake_root(spark))


def build_lake_from_files(spark: SparkSession, delivery_dir: str) -> DataFrame:
    """Build the lake from delivered files and report rows and control totals per table and month.

    ``delivery_dir`` holds the folders ``journeys`` (CSV extracts, also in
    folders of their own), ``docking_stations`` (the CSV list) and ``weather``
    (a JSON document per file).
    """
    root, folder = settings.lake_root(spark), delivery_dir.rstrip("/")
    lake_build.build_lake(
        spark,
        raw.read_journey_csv(spark, f"{folder}/journeys"),
        raw.read_station_csv(spark, f"{folder}/docking_stations"),
        raw.read_weather_json(spark, f"{folder}/weather"),
        root,
    )
    return lake_build.control_totals(spark, root)


def daily_incremental_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append each arrival day's new journeys to the lake's journey, time and distance tables; report the days."""
    return incremental.load_days(spark, settings.lake_root(spark), raw.read_journeys(spark, source_dir), raw.read_station_list(spark, source_dir))


def build_journey_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write one wide row per journey, with calendar, stations, distance and weather, to the lake."""
    m = _model(spark, source_dir)
    return mart.build_journey_mart(m.facts, m.stations, m.weather, settings.lake_root(spark))


def build_dashboard_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write journeys by month, start station and weather, with every subtotal, to the lake."""
    m = _model(spark, source_dir)
    return mart.build_dashboard_summary(m.facts, m.stations, m.weather, settings.lake_root(spark))


def build_demand_training_set(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write daily departures per station with calendar, weather and earlier demand to the lake."""
    from velolake.plans import demand

    m = _model(spark, source_dir)
    return demand.build_demand_training_set(m.facts, m.weather, settings.lake_root(spark))


def build_journeys_from_mixed_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the journey fact table from CSV files with columns in any order; list unusable files beside it.

    ``files_set_aside`` in the lake names each file that lacks a needed column, with those columns.
    """
    root = settings.lake_root(spark)
    lines, unusable = layouts.read_journey_csv_by_header(spark, folder)
    unusable.write.mode("overwrite").parquet(f"{root}/files_set_aside")
    return lake_build.build_fact_journeys(spark, lines, root)


def station_route_distance_lookup_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Journey distances looked up per pair of stations beside those computed per journey."""
    m = _model(spark, source_dir)
    return mart.route_distance_lookup_join(m.distances(), m.stations)


def _lake_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The five tables of the configured lake, untouched; without one, of a lake built in a fresh folder."""
    root = _built_lake(spark)
    if root is None:
        root = settings.fresh_dir(spark, "lake")
        _build_all(spark, source_dir, root)
    return {spec.name: lake.read_table(spark, spec, root) for spec in STAR_SCHEMA}


# ---- warehouse and checks ---------------------------------------------------


def validate_load_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations of NOT NULL and 255-character limits per table, column and rule."""
    return quality.load_violations(_lake_tables(spark, source_dir))


def check_record_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of each star-schema table and whether it is non-empty."""
    return quality.record_counts(_lake_tables(spark, source_dir))


def check_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total and distinct whole-row counts of each star-schema table."""
    return quality.duplicate_rows(_lake_tables(spark, source_dir))


def check_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each star-schema table repeats its documented primary key."""
    return quality.duplicate_keys(_lake_tables(spark, source_dir))


def load_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the lake, reset a fresh warehouse, validate and load it, then check it."""
    tables = _lake_tables(spark, source_dir)
    database = spark.conf.get(settings.WAREHOUSE_DB_CONF, None) or warehouse.DEFAULT_DATABASE
    warehouse.reset_warehouse(spark, settings.fresh_dir(spark, "warehouse"), database, tables[FACT_JOURNEYS.name].count())
    return warehouse.load_warehouse(spark, tables, database)


def reload_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the warehouse's contents with the lake's valid rows, set the others aside and check every table."""
    database = spark.conf.get(settings.WAREHOUSE_DB_CONF, None) or warehouse.DEFAULT_DATABASE
    return warehouse.reload_warehouse(spark, _lake_tables(spark, source_dir), settings.fresh_dir(spark, "warehouse"), database)


# ---- monthly, distance and weather reports ------------------------------------


def rentals_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rentals over a minute and truncated mean minutes per month number."""
    return reports.rentals_per_month(_model(spark, source_dir).facts)


def rentals_per_month_exact(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.rentals_per_month_exact(_model(spark, source_dir).facts)


def rentals_per_year_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.rentals_per_year_month(_model(spark, source_dir).facts)


def distance_by_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean journey distance per month number and weather condition (month-and-day join)."""
    m = _model(spark, source_dir)
    return reports.distance_by_weather(m.located(), m.weather)


def distance_by_weather_full_date(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return reports.distance_by_weather_full_date(m.located(), m.weather)


def time_dim_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).time_dim(distinct=True)


def time_dim_iso_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).time_dim(monday_first=True)


def distances_zero_round_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).distances(same_point_km=0.0)


def journeys_with_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.journeys_with_distance(_model(spark, source_dir).located())


def journeys_with_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return reports.journeys_with_weather(m.facts, m.weather)


def rentals_by_hour_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.rentals_by_hour_weekday(_model(spark, source_dir).time_dim())


def rentals_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.rentals_per_day(_model(spark, source_dir).facts)


def daily_rentals_with_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return reports.daily_rentals_with_weather(m.facts, m.weather)


def rentals_by_conditions(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return reports.rentals_by_conditions(m.facts, m.weather)


def rentals_by_temperature_band(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.rentals_by_temperature_band(daily_rentals_with_weather(spark, source_dir))


def weather_demand_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.weather_demand_correlation(daily_rentals_with_weather(spark, source_dir))


def weekday_weekend_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.weekday_weekend_by_month(_model(spark, source_dir).facts)


def rolling_7day_rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.rolling_7day_rentals(rentals_per_day(spark, source_dir))


def month_over_month_change(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.month_over_month_change(_model(spark, source_dir).facts)


def duration_band_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.duration_band_by_month(_model(spark, source_dir).facts)


def weather_monthly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.weather_monthly_summary(_model(spark, source_dir).weather)


def monthly_distance_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_distance_totals(_model(spark, source_dir).distances())


def average_speed_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.average_speed_by_month(_model(spark, source_dir).located())


# ---- stations and network -----------------------------------------------------


def station_pair_distances(spark: SparkSession, source_dir: str) -> DataFrame:
    return network.station_pair_distances(_model(spark, source_dir).stations)


def station_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    return network.station_flows(_model(spark, source_dir).facts)


def station_daily_net_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    return network.station_daily_net_flow(_model(spark, source_dir).facts)


def route_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return network.route_counts(_model(spark, source_dir).facts)


def round_trip_share_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return network.round_trip_share_by_month(_model(spark, source_dir).facts)


def station_share_of_starts(spark: SparkSession, source_dir: str) -> DataFrame:
    return network.station_share_of_starts(_model(spark, source_dir).facts)


def station_dock_utilisation(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return network.station_dock_utilisation(m.facts, m.stations)


def station_activity_span(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return network.station_activity_span(m.facts, m.stations)


def peak_hour_by_station(spark: SparkSession, source_dir: str) -> DataFrame:
    return network.peak_hour_by_station(_model(spark, source_dir).facts)


def unknown_station_references(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return network.unknown_station_references(m.facts, m.stations)


def station_dim_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return network.station_dim_conflicts(_model(spark, source_dir).stations)


def station_rebalancing_needs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per station and day: running dock level range against docks, and the moves it needs."""
    m = _model(spark, source_dir)
    return rebalancing.station_rebalancing_needs(m.facts, m.stations)


def station_name_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return network.station_name_drift(m.journey_lines, m.stations)


def station_usage_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stations grouped by the hours at which journeys start there."""
    return station_groups.station_usage_groups(_model(spark, source_dir).facts)


def peak_concurrent_journeys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day the most journeys under way at once, to size the fleet."""
    return concurrency.peak_concurrent_journeys(_model(spark, source_dir).facts)


# ---- fleet --------------------------------------------------------------------


def bike_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    return fleet.bike_usage(_model(spark, source_dir).located())


def bike_relocations(spark: SparkSession, source_dir: str) -> DataFrame:
    return fleet.bike_relocations(_model(spark, source_dir).facts)


def bike_idle_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return fleet.bike_idle_gaps(_model(spark, source_dir).facts)


# ---- profiles of the inputs -----------------------------------------------------


def quarantine_rejected_journeys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the lines that the fact table does not represent beside it, with the reason, and return them."""
    path = f"{settings.lake_root(spark)}/quarantined_journeys"
    staging.quarantine_rejected_journeys(raw.read_journeys(spark, source_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def journey_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.journey_key_conflicts(raw.read_journeys(spark, source_dir))


def duration_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.duration_mismatch(_model(spark, source_dir).facts)


def journey_duration_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Journeys lasting far beyond their route's usual duration (lost, kept or undocked bikes)."""
    return profiling.journey_duration_outliers(_model(spark, source_dir).facts)


def source_file_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.source_file_profile(raw.read_journeys(spark, source_dir))


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.late_arrival_report(raw.read_journeys(spark, source_dir))


def weather_coverage_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return profiling.weather_coverage_gaps(m.facts, m.weather)


def weather_day_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.weather_day_conflicts(_model(spark, source_dir).weather)


# ---- approximate aggregates ---------------------------------------------------------


def approx_distinct_bikes_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_distinct_bikes_per_month(_model(spark, source_dir).facts)


def approx_duration_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_duration_quantiles(_model(spark, source_dir).facts)


def approx_distinct_routes_per_station(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_distinct_routes_per_station(_model(spark, source_dir).facts)


# ---- network and demand models ----------------------------------------------------


def station_pagerank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Importance of each station in the network of journeys between stations."""
    from velolake.plans import pagerank

    return pagerank.station_pagerank(_model(spark, source_dir).facts)


def daily_demand_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily journeys predicted from weather and calendar, with a time-ordered hold-out."""
    from velolake.plans import demand

    m = _model(spark, source_dir)
    return demand.daily_demand_model(m.facts, m.weather)


def weather_adjusted_monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly journeys with the fitted weather effect removed, to separate growth from weather."""
    from velolake.plans import demand

    m = _model(spark, source_dir)
    return demand.weather_adjusted_monthly_trend(m.facts, m.weather)


def station_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly departures per station forecast from past journeys and weather."""
    from velolake.plans import demand

    m = _model(spark, source_dir)
    return demand.station_demand_forecast(m.facts, m.weather)
