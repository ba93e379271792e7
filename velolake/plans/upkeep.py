"""Upkeep of a built lake: merge small files, compare two builds, take a faulty extract file back out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velolake.plans.incremental import MONTH, rows_matching_batch_ids
from velolake.plans.lake_build import control_totals, distance_table, station_dim_table, time_dim_table
from velolake.plans.staging import stage_journeys
from velolake.schemas import DIM_JOURNEY_DISTANCES, DIM_TIME, FACT_JOURNEYS, JOURNEY_TABLES, STAR_SCHEMA, TableSpec
from velolake.settings import DEFAULT_CUTOFF, ensure_checkpoint_dir
from velolake.sources import lake

KEYS = ["table_name", "year", "month"]


# ---- few files instead of many ------------------------------------------------


def _copy_crowded(spark: SparkSession, spec: TableSpec, lake_root: str, file_bytes: int) -> None:
    """Copy the partitions with more files than they need, each row with the number of the file it shall go to."""
    # One row per calendar month.
    plan, files = [], 0
    for year, month, held, size in lake.partition_files(spark, spec, lake_root).collect():
        needed = max(1, -(-size // file_bytes))
        if held > needed:
            plan.append((year, month, files, needed))
            files += needed
    if not plan:
        return
    keys = spec.partition_copies
    targets = F.broadcast(spark.createDataFrame(plan, f"{keys[0]} int, {keys[1]} int, _first int, _needed int"))
    crowded = lake.read_table_with_partitions(spark, spec, lake_root).filter(lake.has_keys(keys, [p[:2] for p in plan]))
    numbered = crowded.withColumn("_row", F.monotonically_increasing_id()).join(targets, keys)
    target = (F.col("_first") + F.col("_row") % F.col("_needed")).cast("int").alias("_file")
    copy = numbered.select(*spec.column_names, *keys, target)
    # Without folders per month, no task has to sort all the small files that it reads.
    copy.write.mode("overwrite").parquet(lake.table_dir(_merging(lake_root), spec))


def _merging(lake_root: str) -> str:
    return f"{lake_root.rstrip('/')}/merging"


def _swap_in(spark: SparkSession, spec: TableSpec, lake_root: str) -> None:
    """Let the copied partitions, if there is a whole copy, replace those of the table; then empty the copy."""
    merging = _merging(lake_root)
    if not (lake.is_complete(spark, spec, merging) and lake.table_exists(spark, spec, merging)):
        return
    copy = spark.read.parquet(lake.table_dir(merging, spec))
    last = copy.agg(F.max("_file")).first()[0]
    if last is None:
        return
    # Sorted by key, a file's row groups can be skipped by their statistics.
    merged = copy.repartitionById(last + 1, "_file").sortWithinPartitions(*spec.partition_copies, spec.key).drop("_file")
    writer = merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*spec.partition_copies)
    writer.parquet(lake.table_dir(lake_root, spec))
    nothing = spark.createDataFrame([], copy.schema)
    nothing.write.mode("overwrite").parquet(lake.table_dir(merging, spec))


def compact_lake(spark: SparkSession, lake_root: str, file_bytes: int = 128 * 2**20) -> DataFrame:
    """Merge the files of the journey, time and distance tables: one per ``file_bytes`` that a partition takes, rounded up.

    Partitions that hold no more files than that stay as they are.  The others
    are first copied beside the table.  A run that stops leaves either the old
    partitions or a whole copy, from which the next run goes on; between the
    two, nothing else may write to the lake.

    One row per table, year and month with rows: row_count, control_total (as
    in ``control_totals``), files_before and files_after.
    """
    listed = []
    for moment in ("files_before", "files_after"):
        for spec in JOURNEY_TABLES:
            if moment == "files_before":
                _swap_in(spark, spec, lake_root)
            files = lake.partition_files(spark, spec, lake_root).collect()
            listed += [(spec.name, f["year"], f["month"], moment, f["files"]) for f in files]
            if moment == "files_before":
                _copy_crowded(spark, spec, lake_root, file_bytes)
                _swap_in(spark, spec, lake_root)
    counts = spark.createDataFrame(listed, "table_name string, year int, month int, moment string, files long")
    counts = counts.groupBy(*KEYS).pivot("moment", ["files_before", "files_after"]).agg(F.sum("files"))
    return control_totals(spark, lake_root, JOURNEY_TABLES).join(F.broadcast(counts), KEYS)


# ---- two builds ----------------------------------------------------------------


def compare_lake_builds(spark: SparkSession, old_root: str, new_root: str, changes_dir: str) -> DataFrame:
    """Which rows of an old lake a new one keeps, adds, removes or corrects, per table and month.

    Whole rows are compared, NULL equal to NULL and NaN to NaN.  Of equal rows,
    as many as both lakes hold are unchanged and the surplus is added or
    removed.  These rows go to ``changes_dir``, a folder per table: each
    different row once, with ``change`` (added or removed) and ``copies``.
    Both lakes stay as they are.

    One row per table, year and month: rows_unchanged, rows_added,
    rows_removed, and rows_corrected, the added rows whose rental the old table
    holds in any month (NULL for tables without rentals).
    """
    parts = []
    for spec in STAR_SCHEMA:
        old, new = (lake.read_table(spark, spec, root) for root in (old_root, new_root))
        both = old.withColumn("_n", F.lit(-1)).unionByName(new.withColumn("_n", F.lit(1)))
        surplus = both.groupBy(*spec.column_names).agg(F.sum("_n").alias("_n")).filter("_n != 0")
        change = F.when(F.col("_n") > 0, "added").otherwise("removed").alias("change")
        folder = f"{changes_dir.rstrip('/')}/{spec.name}"
        changed = surplus.select(*spec.column_names, change, F.abs("_n").alias("copies"))
        changed.write.mode("overwrite").option("compression", lake.COMPRESSION).parquet(folder)

        changes = spark.read.parquet(folder)
        added, removed = (changes.filter(F.col("change") == kind) for kind in ("added", "removed"))
        figures = [(new, F.count("*"), "_new"), (added, F.sum("copies"), "rows_added"), (removed, F.sum("copies"), "rows_removed")]
        if "rental_id" in spec.column_names:
            held = rows_matching_batch_ids(old, added).select("rental_id")
            figures.append((added.join(held, "rental_id", "left_semi"), F.sum("copies"), "rows_corrected"))
        year, month = spec.partition_by or (None, None)
        keys = [F.lit(spec.name).alias("table_name"), *[(F.col(c) if c else F.lit(None)).cast("int").alias(k) for c, k in ((year, "year"), (month, "month"))]]
        parts += [df.groupBy(*keys).agg(value.alias(name)) for df, value, name in figures]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    sums = together.groupBy(*KEYS).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("_new", "rows_added", "rows_removed", "rows_corrected")])
    rentals = F.col("table_name").isin([spec.name for spec in STAR_SCHEMA if "rental_id" in spec.column_names])
    unchanged = (F.col("_new") - F.col("rows_added")).alias("rows_unchanged")
    return sums.select(*KEYS, unchanged, "rows_added", "rows_removed", F.when(rentals, F.col("rows_corrected")).alias("rows_corrected"))


# ---- a faulty delivery -----------------------------------------------------------


def largest_source_file(lines: DataFrame) -> str | None:
    """The file with the most lines; of several, the first by name."""
    found = lines.groupBy("source_file").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "source_file").first()
    return found["source_file"] if found else None


def withdraw_source_file(
    spark: SparkSession,
    lake_root: str,
    lines: DataFrame,
    station_lines: DataFrame,
    source_file: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Take an extract file (by default the largest) out of the lake, as if it had never been delivered.

    ``lines`` are all delivered lines, those of the file included.  A rental
    that other files deliver too stays, with the values that their lines give,
    and may move to another month.  Only months in which a rental changes are
    rewritten.  The journey table comes last, so that a run which stopped
    before it finds the same months again.

    One row per table, year and month with rows before or afterwards:
    rows_before, rows_after and control_total (as in ``control_totals``) of the
    rows afterwards.
    """
    ensure_checkpoint_dir(spark)
    before = control_totals(spark, lake_root, JOURNEY_TABLES).select(*KEYS, F.col("row_count").alias("rows_before")).checkpoint()
    name = F.lit(source_file if source_file is not None else largest_source_file(lines))
    faulty = lines.filter(F.col("source_file").eqNullSafe(name))
    rentals = faulty.select(F.col("rental_id").alias("_withdrawn")).distinct()
    of_file = F.col("rental_id").eqNullSafe(F.col("_withdrawn"))

    others = lines.filter(~F.col("source_file").eqNullSafe(name)).join(rentals, of_file, "left_semi")
    remaining = stage_journeys(others, cutoff).checkpoint()
    facts = lake.read_table(spark, FACT_JOURNEYS, lake_root)
    held = rows_matching_batch_ids(facts, faulty).join(rentals, of_file, "left_semi").checkpoint()
    changed = held.exceptAll(remaining).unionByName(remaining.exceptAll(held))
    # One row per calendar month.
    months = [tuple(m) for m in changed.select(*MONTH).distinct().collect()]
    if months:
        kept = lake.read_partitions(spark, FACT_JOURNEYS, lake_root, months).join(rentals, of_file, "left_anti")
        rows = kept.unionByName(remaining.filter(lake.has_keys(MONTH, months))).checkpoint()
        distances = distance_table(rows, station_dim_table(station_lines)).checkpoint()
        for spec, df in ((DIM_TIME, time_dim_table(rows)), (DIM_JOURNEY_DISTANCES, distances), (FACT_JOURNEYS, rows)):
            lake.replace_partitions(df, spec, lake_root, months)

    after = control_totals(spark, lake_root, JOURNEY_TABLES).withColumnRenamed("row_count", "rows_after")
    same = reduce(lambda a, b: a & b, [before[k].eqNullSafe(after[k]) for k in KEYS])
    keys = [F.coalesce(before[k], after[k]).alias(k) for k in KEYS]
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("rows_before", "rows_after")]
    return before.join(after, same, "full").select(*keys, *counts, "control_total")
