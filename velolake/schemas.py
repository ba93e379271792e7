"""Table declarations: one place for every layout the lake and warehouse use.

Each star-schema table is declared once with its columns (in stored order,
which the positional warehouse load depends on), NOT NULL and VARCHAR(255)
constraints, lake folder, partition keys, documented primary key and whether
joins should replicate it (small dimensions) or spread it (fact-sized tables).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


@dataclass(frozen=True)
class Column:
    name: str
    sql_type: str
    not_null: bool = False
    max_length: int | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    lake_dir: str
    columns: tuple[Column, ...]
    partition_by: tuple[str, ...] = ()
    key: str | None = None
    replicated: bool = False
    # Warehouse tables that are joined on rental_id are bucketed on it, so the
    # join reads matching buckets side by side instead of shuffling both.
    bucket_by: str | None = None
    # Rows repeat so much that a few compressed bytes unfold into very many of
    # them, so writes are divided by row count instead of size.
    repetitive: bool = False
    # Order of the rows within a lake file: like rows beside each other compress well.
    sort_by: tuple[str, ...] = ()

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def partition_copies(self) -> list[str]:
        """Partition directories use ``_``-suffixed copies so the originals stay in the files."""
        return [f"{c}_" for c in self.partition_by]

    def ddl_columns(self) -> str:
        parts = []
        for c in self.columns:
            t = f"VARCHAR({c.max_length})" if c.max_length else c.sql_type.upper()
            parts.append(f"{c.name} {t}" + (" NOT NULL" if c.not_null else ""))
        return ", ".join(parts)


FACT_JOURNEYS = TableSpec(
    name="fact_journeys",
    lake_dir="journeys",
    columns=(
        Column("rental_id", "bigint", not_null=True),
        Column("bike_id", "int"),
        Column("rental_duration_seconds", "int"),
        Column("start_station_id", "int"),
        Column("rental_start_date", "timestamp_ntz"),
        Column("end_station_id", "int"),
        Column("rental_end_date", "timestamp_ntz"),
        Column("rental_start_year", "int"),
        Column("rental_start_month", "int"),
        Column("rental_start_day", "int"),
    ),
    partition_by=("rental_start_year", "rental_start_month"),
    key="rental_id",
    bucket_by="rental_id",
    sort_by=("rental_start_date",),
)

DIM_DOCKING_STATIONS = TableSpec(
    name="dim_docking_stations",
    lake_dir="infrastructure/docking_stations",
    columns=(
        Column("docking_station_live_date", "string", max_length=255),
        Column("docking_station_name", "string", max_length=255),
        Column("docking_station_id", "int"),
        Column("docking_points", "int"),
        Column("docking_station_latitude", "double"),
        Column("docking_station_longitude", "double"),
    ),
    key="docking_station_id",
    replicated=True,
)

DIM_TIME = TableSpec(
    name="dim_time",
    lake_dir="time",
    columns=(
        Column("rental_start_date", "timestamp_ntz", not_null=True),
        Column("hour", "int", not_null=True),
        Column("day", "int", not_null=True),
        Column("weekday", "int", not_null=True),
        Column("week", "int", not_null=True),
        Column("month", "int", not_null=True),
        Column("year", "int", not_null=True),
    ),
    partition_by=("year", "month"),
    key="rental_start_date",
    repetitive=True,
    sort_by=("rental_start_date",),
)

DIM_JOURNEY_DISTANCES = TableSpec(
    name="dim_journey_distances",
    lake_dir="journey_distances",
    columns=(
        Column("rental_id", "bigint", not_null=True),
        Column("start_station_id", "int"),
        Column("start_lat", "double"),
        Column("start_lon", "double"),
        Column("rental_start_year", "int"),
        Column("rental_start_month", "int"),
        Column("rental_start_day", "int"),
        Column("end_station_id", "int"),
        Column("end_lat", "double"),
        Column("end_lon", "double"),
        Column("journey_distance_km", "double"),
    ),
    partition_by=("rental_start_year", "rental_start_month"),
    key="rental_id",
    bucket_by="rental_id",
    sort_by=("start_station_id", "end_station_id"),
)

DIM_DAILY_WEATHER = TableSpec(
    name="dim_daily_weather",
    lake_dir="weather",
    columns=(
        Column("date", "date", not_null=True),
        Column("year", "int"),
        Column("month", "int"),
        Column("day_of_month", "int"),
        Column("conditions", "string", max_length=255),
        Column("description", "string", max_length=255),
        Column("avg_temp", "double"),
        Column("min_temp", "double"),
        Column("max_temp", "double"),
        Column("precipitation", "double"),
        Column("windspeed", "double"),
        Column("sunrise", "string", max_length=255),
        Column("sunset", "string", max_length=255),
    ),
    partition_by=("year", "month"),
    key="date",
    replicated=True,
)

# One wide row per journey, made from the star schema for readers outside it.
JOURNEY_MART = TableSpec(
    name="journey_mart",
    lake_dir="journey_mart",
    columns=(
        Column("rental_id", "bigint"),
        Column("bike_id", "int"),
        Column("rental_duration_seconds", "int"),
        Column("rental_start_date", "timestamp_ntz"),
        Column("rental_end_date", "timestamp_ntz"),
        Column("rental_start_year", "int"),
        Column("rental_start_month", "int"),
        Column("rental_start_day", "int"),
        Column("weekday", "int"),
        Column("hour", "int"),
        Column("start_station_id", "int"),
        Column("start_station_name", "string"),
        Column("end_station_id", "int"),
        Column("end_station_name", "string"),
        Column("journey_distance_km", "double"),
        Column("conditions", "string"),
        Column("avg_temp", "double"),
        Column("precipitation", "double"),
        Column("windspeed", "double"),
    ),
    partition_by=("rental_start_year", "rental_start_month"),
    key="rental_id",
)

# Subtotals of the journey mart, for dashboards.
JOURNEY_SUMMARY = TableSpec(
    name="journey_summary",
    lake_dir="journey_summary",
    columns=(
        Column("by_month", "boolean", not_null=True),
        Column("by_station", "boolean", not_null=True),
        Column("by_conditions", "boolean", not_null=True),
        Column("rental_start_year", "int"),
        Column("rental_start_month", "int"),
        Column("start_station_id", "int"),
        Column("conditions", "string"),
        Column("journeys", "bigint"),
        Column("bikes", "bigint"),
        Column("total_duration_seconds", "bigint"),
        Column("total_distance_km", "double"),
    ),
)

# Departures per station and date with what was known before that date.
DEMAND_TRAINING = TableSpec(
    name="demand_training",
    lake_dir="demand_training",
    columns=(
        Column("station_id", "int"),
        Column("use_date", "date"),
        Column("departures", "bigint"),
        Column("weekday", "int"),
        Column("month", "int"),
        Column("conditions", "string"),
        Column("avg_temp", "double"),
        Column("precipitation", "double"),
        Column("windspeed", "double"),
        Column("departures_day_before", "bigint"),
        Column("departures_week_before", "bigint"),
        Column("mean_departures_28_days", "double"),
    ),
)

# The five star-schema tables in build order (distances read the written fact
# and station tables, so they come after both).
STAR_SCHEMA = (
    DIM_DOCKING_STATIONS,
    FACT_JOURNEYS,
    DIM_TIME,
    DIM_JOURNEY_DISTANCES,
    DIM_DAILY_WEATHER,
)
TABLES = {t.name: t for t in STAR_SCHEMA}
# The tables that grow with the journeys.
JOURNEY_TABLES = (FACT_JOURNEYS, DIM_TIME, DIM_JOURNEY_DISTANCES)

FACT_COLUMNS = FACT_JOURNEYS.column_names
DISTANCE_COLUMNS = DIM_JOURNEY_DISTANCES.column_names

# Raw journey extract line as delivered (the journeys table).
RAW_JOURNEY_SCHEMA = StructType(
    [
        StructField("rental_id", LongType()),
        StructField("duration", StringType()),
        StructField("bike_id", IntegerType()),
        StructField("end_date", StringType()),
        StructField("end_station_id", IntegerType()),
        StructField("end_station_name", StringType()),
        StructField("start_date", StringType()),
        StructField("start_station_id", IntegerType()),
        StructField("start_station_name", StringType()),
        StructField("source_file", StringType()),
        StructField("arrived_at", TimestampNTZType()),
    ]
)
RAW_JOURNEY_COLUMNS = [f.name for f in RAW_JOURNEY_SCHEMA.fields]

# Raw docking-station list line (the docking_stations table).
RAW_STATION_SCHEMA = StructType(
    [
        StructField("go_live", StringType()),
        StructField("docking_station", StringType()),
        StructField("docking_station_id", IntegerType()),
        StructField("docking_points", IntegerType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
    ]
)

# Journey extract CSV files bind by position; the header line is skipped.
JOURNEY_CSV_SCHEMA = StructType(
    [
        StructField("rental_id", LongType()),
        StructField("duration", StringType()),
        StructField("bike_id", IntegerType()),
        StructField("end_date", StringType()),
        StructField("end_station_id", IntegerType()),
        StructField("end_station_name", StringType()),
        StructField("start_date", StringType()),
        StructField("start_station_id", IntegerType()),
        StructField("start_station_name", StringType()),
    ]
)

# Only the day fields the weather dimension uses; reading with this narrow
# schema skips inference and prunes every other nested field at the scan.
WEATHER_DAY_SCHEMA = StructType(
    [
        StructField("datetime", StringType()),
        StructField("conditions", StringType()),
        StructField("description", StringType()),
        StructField("temp", DoubleType()),
        StructField("tempmin", DoubleType()),
        StructField("tempmax", DoubleType()),
        StructField("precip", DoubleType()),
        StructField("windspeed", DoubleType()),
        StructField("sunrise", StringType()),
        StructField("sunset", StringType()),
    ]
)
WEATHER_DOC_SCHEMA = StructType([StructField("days", ArrayType(WEATHER_DAY_SCHEMA))])
