"""Incremental maintenance of the fact table from new batches of journey lines.

Four policies, all on the partitioned lake tables:

* ``append_new_journeys`` appends only rentals the table does not hold yet;
  rerunning a batch adds nothing.
* ``refresh_month_partitions`` rebuilds only the start months a batch
  touches, with dynamic partition overwrite; other months are not rewritten.
* ``upsert_corrected_journeys`` replaces rentals re-sent in the batch by their
  most recently delivered version and inserts new ones, rewriting only the
  months that hold a changed or new rental.
* ``load_days`` appends whole arrival days to the journey, time and distance
  tables; rerunning a day adds nothing and completes one that broke off.

Rental ids match NULL-safely (NULL is one rental id).  Where a job rewrites
partitions it also reads, the merged rows are first checkpointed to the
shared checkpoint folder, which cuts the read from the rewritten files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velolake.functions.calendar import ntz_micros
from velolake.operators.broadcast import bounded_broadcast
from velolake.operators.dedup import first_per_key
from velolake.operators.replicate import replicate_rows
from velolake.plans.lake_build import distance_table, station_dim_table, time_dim_table
from velolake.plans.staging import STAGE_ORDER, after_cutoff, parse_journey_lines, stage_journeys, with_start_parts
from velolake.schemas import DIM_JOURNEY_DISTANCES, DIM_TIME, FACT_COLUMNS, FACT_JOURNEYS, TableSpec
from velolake.settings import DEFAULT_CUTOFF, ensure_checkpoint_dir
from velolake.sources import lake

MONTH = ["rental_start_year", "rental_start_month"]


def _keys(df: DataFrame, alias: str) -> DataFrame:
    return df.select(F.col("rental_id").alias(alias))


def rows_matching_batch_ids(table: DataFrame, batch_lines: DataFrame) -> DataFrame:
    """The table's rows whose rental id can equal one of the batch's ids.

    Those are the ids within the batch's smallest and largest id, plus NULL
    ids when the batch has any.  The bounds are computed once from the raw
    batch (a small scan) and applied as literal filters, which reach the
    Parquet scan: row groups whose id statistics lie outside the range are
    skipped, so matching a batch against a large table reads roughly the
    part of the table near the batch's ids, not every id it holds.
    """
    bounds = batch_lines.agg(
        F.min("rental_id").alias("lo"),
        F.max("rental_id").alias("hi"),
        F.count_if(F.col("rental_id").isNull()).alias("nulls"),
    ).first()
    keep = F.lit(False)
    if bounds["lo"] is not None:
        keep = F.col("rental_id").between(F.lit(bounds["lo"]), F.lit(bounds["hi"]))
    if bounds["nulls"]:
        keep = keep | F.col("rental_id").isNull()
    return table.where(keep)


def append_new_journeys(
    spark: SparkSession, lake_root: str, batch_lines: DataFrame, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Append the batch's staged rentals whose id the fact table lacks; return the table."""
    staged = stage_journeys(batch_lines, cutoff)
    held = _keys(rows_matching_batch_ids(lake.read_table(spark, FACT_JOURNEYS, lake_root), batch_lines), "_held")
    new = staged.join(held, staged["rental_id"].eqNullSafe(held["_held"]), "left_anti")
    lake.write_table(new, FACT_JOURNEYS, lake_root, mode="append")
    return lake.read_table(spark, FACT_JOURNEYS, lake_root)


def _keys_of(months: DataFrame) -> list[tuple]:
    """The (year, month) pairs of ``months``: one per calendar month that a batch affects, so few."""
    return [tuple(m) for m in months.select(*MONTH).distinct().collect()]


def refresh_month_partitions(
    spark: SparkSession,
    lake_root: str,
    all_lines: DataFrame,
    batch_lines: DataFrame,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Rebuild the start months the batch touches from all lines; keep every other month.

    A touched month can end up empty, where all of its journeys turn out to
    have started in another one.
    """
    touched = bounded_broadcast(stage_journeys(batch_lines, cutoff).select(*MONTH).distinct())
    ensure_checkpoint_dir(spark)
    rebuilt = stage_journeys(all_lines, cutoff).join(touched, MONTH, "left_semi").checkpoint()
    lake.replace_partitions(rebuilt, FACT_JOURNEYS, lake_root, _keys_of(touched))
    return lake.read_table(spark, FACT_JOURNEYS, lake_root)


def latest_delivered(batch_lines: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Per rental id, the batch line with the greatest ``arrived_at`` (ties by staging order)."""
    parsed = after_cutoff(parse_journey_lines(batch_lines, keep=("arrived_at",)), cutoff).withColumn(
        "_arrival", ntz_micros("arrived_at")
    )
    chosen = first_per_key(
        parsed.drop("arrived_at"),
        "rental_id",
        ["_arrival", *STAGE_ORDER],
        descending=[True] + [False] * len(STAGE_ORDER),
    )
    return with_start_parts(chosen).select(*FACT_COLUMNS)


def upsert_corrected_journeys(
    spark: SparkSession, lake_root: str, batch_lines: DataFrame, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Merge the batch into the fact table: latest version per rental wins; return the table."""
    incoming = latest_delivered(batch_lines, cutoff)
    existing = lake.read_table(spark, FACT_JOURNEYS, lake_root)
    incoming_keys = _keys(incoming, "_in")
    replaced_months = rows_matching_batch_ids(existing, batch_lines).join(
        incoming_keys, existing["rental_id"].eqNullSafe(incoming_keys["_in"]), "left_semi"
    ).select(*MONTH)
    affected = _keys_of(replaced_months.unionByName(incoming.select(*MONTH)))
    stored = lake.read_partitions(spark, FACT_JOURNEYS, lake_root, affected)
    kept = stored.join(incoming_keys, stored["rental_id"].eqNullSafe(incoming_keys["_in"]), "left_anti")
    merged = kept.unionByName(incoming)
    ensure_checkpoint_dir(spark)
    merged = merged.checkpoint(eager=True)
    lake.replace_partitions(merged, FACT_JOURNEYS, lake_root, affected)
    return lake.read_table(spark, FACT_JOURNEYS, lake_root)


def _missing_times(facts: DataFrame, times: DataFrame) -> DataFrame:
    """Time rows that ``times`` lacks: it needs as many of each start as there are journeys."""
    wanted = facts.groupBy("rental_start_date").agg(F.count("*").alias("_wanted"))
    held = times.groupBy("rental_start_date").agg(F.count("*").alias("_held"))
    short = wanted.join(held, "rental_start_date", "left").withColumn("_n", F.col("_wanted") - F.coalesce("_held", F.lit(0)))
    return time_dim_table(replicate_rows(short.filter("_n > 0").select("rental_start_date", "_n"), "_n"))


def load_days(
    spark: SparkSession, lake_root: str, lines: DataFrame, station_lines: DataFrame, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Append the journeys of ``lines`` that the lake lacks, as if day by day of their arrival; report each day.

    A rental keeps the values of the first day that delivered it validly, so
    later corrections change nothing.  The time and distance tables get the
    rows of the new journeys, and those that an earlier run over the same days
    did not come to write.  All days are loaded in one pass, with the same
    result as one run per day in their order.

    One row per day with lines: load_date, lines_received, journeys_added,
    distances_added and journeys_total, the journeys in the lake after that day.
    """
    ensure_checkpoint_dir(spark)
    dated = lines.withColumn("_day", F.to_date("arrived_at"))
    parsed = after_cutoff(parse_journey_lines(dated, keep=("_day",)), cutoff).withColumn("_order", F.unix_date("_day"))
    staged = with_start_parts(first_per_key(parsed.drop("_day"), "rental_id", ["_order", *STAGE_ORDER]))
    held = lake.read_or_empty(spark, FACT_JOURNEYS, lake_root)
    before = held.count()
    keys = _keys(rows_matching_batch_ids(held, lines), "_held").withColumn("_new", F.lit(False))
    staged = staged.join(keys, F.col("rental_id").eqNullSafe(F.col("_held")), "left")
    staged = staged.select(*FACT_COLUMNS, "_order", F.coalesce("_new", F.lit(True)).alias("_new")).checkpoint()
    new = staged.filter("_new")
    lake.write_table(new, FACT_JOURNEYS, lake_root, mode="append")

    # Only months that the lines touch can lack rows.  They are few, so they become a filter that prunes folders.
    months = _keys_of(staged)

    def of_months(spec: TableSpec) -> DataFrame:
        if not lake.table_exists(spark, spec, lake_root):
            return lake.read_or_empty(spark, spec, lake_root)
        return lake.read_partitions(spark, spec, lake_root, months)

    facts = of_months(FACT_JOURNEYS)
    times = _missing_times(facts, of_months(DIM_TIME)).checkpoint()
    located = distance_table(facts, station_dim_table(station_lines))
    distances = located.join(of_months(DIM_JOURNEY_DISTANCES).select("rental_id"), "rental_id", "left_anti").checkpoint()
    lake.write_table(times, DIM_TIME, lake_root, mode="append")
    lake.write_table(distances, DIM_JOURNEY_DISTANCES, lake_root, mode="append")

    # From here on there is one row per day.
    received = dated.groupBy(F.unix_date("_day").alias("_order")).agg(F.count("*").alias("lines_received"))
    added = new.groupBy("_order").agg(F.count("*").alias("journeys_added"))
    # Such narrow rows are dealt by number: by size, a task would sort very many of them.
    ids = distances.select("rental_id").repartition(staged.count() // lake.ROWS_PER_TASK + 1, "rental_id")
    measured = staged.join(ids, "rental_id", "left_semi").groupBy("_order").agg(F.count("*").alias("distances_added"))
    report = received.join(added, "_order", "left").join(measured, "_order", "left").na.fill(0)
    total = F.lit(before) + F.sum("journeys_added").over(Window.orderBy("_order"))
    return report.select(
        F.date_from_unix_date("_order").alias("load_date"), "lines_received", "journeys_added", "distances_added", total.alias("journeys_total")
    )
