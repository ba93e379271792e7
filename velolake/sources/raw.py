"""Readers for the three raw inputs.

The raw inputs come either as Parquet tables that hold the delivered lines
unchanged (``journeys``, ``docking_stations``, ``weather_docs`` below one
folder), or as the delivered files themselves: journey extract CSV files, the
docking-station CSV list and multi-line daily-weather JSON documents.  Both
paths produce the same raw DataFrames, so every job downstream is the same.
Every reader projects to the columns the jobs use, so Parquet scans prune.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from velolake.schemas import (
    JOURNEY_CSV_SCHEMA,
    RAW_JOURNEY_COLUMNS,
    RAW_JOURNEY_SCHEMA,
    RAW_STATION_SCHEMA,
    WEATHER_DOC_SCHEMA,
)


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_journeys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw journey extract lines, one row per delivered line."""
    return spark.read.schema(RAW_JOURNEY_SCHEMA).parquet(table_path(source_dir, "journeys")).select(*RAW_JOURNEY_COLUMNS)


def read_station_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw docking-station list lines."""
    return spark.read.schema(RAW_STATION_SCHEMA).parquet(table_path(source_dir, "docking_stations")).select(
        *[f.name for f in RAW_STATION_SCHEMA.fields]
    )


def read_weather_docs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily-weather documents, read with the narrow schema of the used day fields.

    The explicit schema skips inference and prunes every unused nested field
    at the Parquet scan.
    """
    return spark.read.schema(WEATHER_DOC_SCHEMA).parquet(table_path(source_dir, "weather_docs"))


def read_journey_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Journey extract CSV files bound by position: files, globs, or folders with all files below them.

    The header line is skipped, quoted commas and doubled quotes are honoured
    and a bad cell becomes NULL.  ``source_file`` records the file each line
    came from and ``arrived_at`` its modification time as a wall-clock value.
    """
    df = _csv(spark, JOURNEY_CSV_SCHEMA).csv(paths)
    return df.select(
        *JOURNEY_CSV_SCHEMA.fieldNames(),
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("arrived_at"),
    )


def _csv(spark: SparkSession, schema: StructType) -> DataFrameReader:
    reader = spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE")
    return reader.option("escape", '"').option("recursiveFileLookup", True)


def read_station_csv(spark: SparkSession, path: str) -> DataFrame:
    """The docking-station list CSV, bound by position with a fixed typed schema."""
    return _csv(spark, RAW_STATION_SCHEMA).csv(path)


def read_weather_json(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Daily-weather JSON documents that span lines, one per file, with the narrow explicit schema."""
    return spark.read.schema(WEATHER_DOC_SCHEMA).option("multiLine", True).option("recursiveFileLookup", True).json(paths)
