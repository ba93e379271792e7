"""Continuous ingest of journey extract files and reports kept current from it.

``ingest_journey_files`` watches a landing folder.  Files are taken in the
order they landed (modification time), a bounded number per micro-batch.
Each micro-batch is parsed and cut off like the batch staging, keeps per
rental id its earliest-arriving line (ties by the staging order), drops
rentals the fact table already holds (reading only the table's ids within
the micro-batch's id range) and appends the rest.  Progress lives in
the checkpoint folder; a micro-batch replayed after a failure finds its
rentals already written and appends nothing, so a restart neither loses nor
doubles rows.

The downstream streams read the fact table itself as a file stream, each
with its own checkpoint: the monthly report and hourly station counts are
stateful aggregations (complete output, rewritten whole per trigger); the
distance stream joins new facts with the static station list and appends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from velolake.functions.calendar import ntz_micros
from velolake.operators.dedup import first_per_key
from velolake.operators.stations import locate_journeys
from velolake.plans.incremental import rows_matching_batch_ids
from velolake.plans.lake_build import station_dim_table
from velolake.plans.staging import STAGE_ORDER, after_cutoff, parse_journey_lines, with_start_parts
from velolake.schemas import DIM_JOURNEY_DISTANCES, FACT_COLUMNS, FACT_JOURNEYS, RAW_JOURNEY_SCHEMA
from velolake.settings import DEFAULT_CUTOFF
from velolake.sources import lake


def first_delivered(lines: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Per rental id, the earliest-arriving line after the cutoff (ties by staging order)."""
    parsed = after_cutoff(parse_journey_lines(lines, keep=("arrived_at",)), cutoff).withColumn(
        "_arrival", ntz_micros("arrived_at")
    )
    chosen = first_per_key(parsed.drop("arrived_at"), "rental_id", ["_arrival", *STAGE_ORDER])
    return with_start_parts(chosen).select(*FACT_COLUMNS)


def _append_new_rentals(spark: SparkSession, batch: DataFrame, lake_root: str, cutoff: str) -> None:
    rows = first_delivered(batch, cutoff)
    if lake.table_exists(spark, FACT_JOURNEYS, lake_root):
        facts = lake.read_table(spark, FACT_JOURNEYS, lake_root)
        held = rows_matching_batch_ids(facts, batch).select(F.col("rental_id").alias("_held"))
        rows = rows.join(held, rows["rental_id"].eqNullSafe(held["_held"]), "left_anti")
    lake.write_table(rows, FACT_JOURNEYS, lake_root, mode="append")


def ingest_journey_files(
    spark: SparkSession,
    landing_dir: str,
    lake_root: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 4,
    cutoff: str = DEFAULT_CUTOFF,
    available_now: bool = True,
):
    """Start the ingest stream; with ``available_now`` it processes all landed files and stops."""
    lines = (
        spark.readStream.schema(RAW_JOURNEY_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )
    writer = (
        lines.writeStream.foreachBatch(lambda df, _batch_id: _append_new_rentals(spark, df, lake_root, cutoff))
        .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/ingest")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def fact_stream(spark: SparkSession, lake_root: str) -> DataFrame:
    """The fact table read as a stream of appended files."""
    schema = StructType([f for f in spark.read.parquet(lake.table_dir(lake_root, FACT_JOURNEYS)).schema.fields if f.name in FACT_COLUMNS])
    return spark.readStream.schema(schema).parquet(lake.table_dir(lake_root, FACT_JOURNEYS)).select(*FACT_COLUMNS)


def _replace_result(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def _complete_to(result_path: str, checkpoint: str, agg: DataFrame):
    return (
        agg.writeStream.outputMode("complete")
        .foreachBatch(lambda df, _batch_id: _replace_result(df, result_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def monthly_rentals_stream(spark: SparkSession, lake_root: str, result_path: str, checkpoint_dir: str):
    """Keep (month, rentals over a minute, sum of whole minutes, kept rows) current."""
    facts = fact_stream(spark, lake_root).where(F.col("rental_duration_seconds") > 60)
    agg = facts.groupBy("rental_start_month").agg(
        F.count("rental_id").alias("rentals"),
        F.sum(F.expr("rental_duration_seconds div 60")).alias("minutes"),
        F.count(F.lit(1)).alias("kept"),
    )
    return _complete_to(result_path, f"{checkpoint_dir.rstrip('/')}/monthly", agg)


def monthly_rentals_result(spark: SparkSession, result_path: str) -> DataFrame:
    """The monthly report from the stream's running totals."""
    return (
        spark.read.parquet(result_path)
        .select(
            "rental_start_month",
            "rentals",
            F.expr("minutes div kept").alias("avg_duration_mins"),
        )
        .orderBy("rental_start_month")
    )


def hourly_station_starts_stream(spark: SparkSession, lake_root: str, result_path: str, checkpoint_dir: str):
    """Keep journey starts per station and start hour current."""
    facts = fact_stream(spark, lake_root).where(F.col("start_station_id").isNotNull())
    # date_trunc would give a timestamp in the session's zone.
    past_hour = "make_dt_interval(0, 0, minute(rental_start_date), extract(SECOND FROM rental_start_date))"
    agg = facts.groupBy(
        "start_station_id", F.expr(f"rental_start_date - {past_hour}").alias("window_start")
    ).agg(F.count(F.lit(1)).alias("starts"))
    return _complete_to(result_path, f"{checkpoint_dir.rstrip('/')}/hourly", agg)


def _append_new_distances(spark: SparkSession, rows: DataFrame, lake_root: str) -> None:
    if lake.table_exists(spark, DIM_JOURNEY_DISTANCES, lake_root):
        stored = lake.read_table(spark, DIM_JOURNEY_DISTANCES, lake_root)
        held = rows_matching_batch_ids(stored, rows).select(F.col("rental_id").alias("_held"))
        rows = rows.join(held, rows["rental_id"].eqNullSafe(held["_held"]), "left_anti")
    lake.write_table(rows, DIM_JOURNEY_DISTANCES, lake_root, mode="append")


def journey_distances_stream(spark: SparkSession, lake_root: str, station_lines: DataFrame, checkpoint_dir: str):
    """Append distance rows for new facts, located against the static station list.

    Rows join the partitions of the lake's distance table.  Rentals that the
    table holds already, from a lake build or a replayed micro-batch, are left out.
    """
    located = locate_journeys(fact_stream(spark, lake_root), station_dim_table(station_lines))
    rows = located.where("has_distance").select(*DIM_JOURNEY_DISTANCES.column_names)
    return (
        rows.writeStream.foreachBatch(lambda df, _batch_id: _append_new_distances(spark, df, lake_root))
        .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/distances")
        .trigger(availableNow=True)
        .start()
    )
