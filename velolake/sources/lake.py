"""Lake tables: Parquet folders below one lake root.

Partitioned tables are written on ``_``-suffixed copies of their partition
keys, so the year and month also stay inside the files and a positional load
of the files sees complete rows.  Before writing, rows are rebalanced on the
partition keys: adaptive execution sizes the write tasks from the data and
splits a month that is much larger than the rest, so files stay near the
advisory size and no task writes a whole month alone.  Rows of repetitive
tables, and rows that come in an order which compresses well, are counted and
dealt in equal numbers instead, as their compressed size says little about the
memory that sorting them takes.  Within a file, rows
that resemble each other stand together, which makes the files smaller and
whatever is shuffled after reading them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from velolake.schemas import TableSpec


# Where rows are dealt by their number: those that one task sorts and writes, about.
ROWS_PER_TASK = 2_000_000
# Lake files are written once and read often, so they are compressed harder than by default.
COMPRESSION = "zstd"


def table_dir(lake_root: str, spec: TableSpec) -> str:
    return f"{lake_root.rstrip('/')}/{spec.lake_dir}"


def prepare_for_write(
    df: DataFrame, spec: TableSpec, derive: Callable[[DataFrame], DataFrame] | None = None, by_count: bool = False
) -> DataFrame:
    """Columns in stored order, plus partition-key copies, rebalanced and sorted for writing.

    With ``derive``, ``df`` holds the rows that the table's rows derive from,
    in the same partitions.  It is applied after rebalancing, so that only the
    columns it reads are shuffled.  ``by_count`` deals rows by their number, as
    for repetitive tables; ``df`` is then read several times.
    """
    rows = df if derive else df.select(*spec.column_names)
    if not spec.partition_by:
        return (derive(rows) if derive else rows).select(*spec.column_names).hint("rebalance")
    if spec.repetitive:
        # The row number divides equal rows too.
        tasks = df.count() // ROWS_PER_TASK + 1
        numbered = rows.withColumn("_row", F.monotonically_increasing_id())
        rows = numbered.repartitionByRange(tasks, spec.key, "_row").drop("_row")
    elif by_count:
        tasks = max(df.count() // ROWS_PER_TASK + 1, df.sparkSession.sparkContext.defaultParallelism)
        # The row number keeps the order that the rows come in, in which they compress well.
        numbered = rows.withColumn("_row", F.monotonically_increasing_id())
        rows = numbered.repartitionByRange(tasks, *spec.partition_by, "_row").drop("_row")
    else:
        rows = rows.hint("rebalance", *spec.partition_by)
    stored = (derive(rows) if derive else rows).select(*spec.column_names)
    copies = {f"{c}_": F.col(c) for c in spec.partition_by}
    return stored.withColumns(copies).sortWithinPartitions(*copies, *spec.sort_by)


def write_table(
    df: DataFrame,
    spec: TableSpec,
    lake_root: str,
    mode: str = "overwrite",
    derive: Callable[[DataFrame], DataFrame] | None = None,
    by_count: bool = False,
) -> str:
    """Write a lake table; ``overwrite`` replaces everything it held before.  The rest is as in ``prepare_for_write``."""
    path = table_dir(lake_root, spec)
    writer = prepare_for_write(df, spec, derive, by_count).write.mode(mode).option("compression", COMPRESSION)
    if spec.partition_by:
        writer = writer.partitionBy(*spec.partition_copies)
    writer.parquet(path)
    return path


def overwrite_partitions(df: DataFrame, spec: TableSpec, lake_root: str) -> str:
    """Replace only the partitions that ``df`` has rows for; keep all others."""
    path = table_dir(lake_root, spec)
    (
        prepare_for_write(df, spec)
        .write.mode("overwrite")
        .options(partitionOverwriteMode="dynamic", compression=COMPRESSION)
        .partitionBy(*spec.partition_copies)
        .parquet(path)
    )
    return path


def clear_partitions(spark: SparkSession, spec: TableSpec, lake_root: str, keys: list[tuple]) -> None:
    """Leave the partitions of ``keys`` (values in the order of ``partition_by``) without rows.

    ``overwrite_partitions`` keeps every partition that it gets no rows for, so
    one that lost all of its rows is overwritten with an empty file.
    """
    stored = read_table(spark, spec, lake_root).limit(0)
    for key in keys:
        folder = "/".join(f"{name}={value}" for name, value in zip(spec.partition_copies, key, strict=True))
        stored.coalesce(1).write.mode("overwrite").parquet(f"{table_dir(lake_root, spec)}/{folder}")


def replace_partitions(df: DataFrame, spec: TableSpec, lake_root: str, keys: list[tuple]) -> None:
    """Let the partitions of ``keys`` hold exactly ``df``, which must not depend on the table any more."""
    # Partitions are few: one per calendar month.
    filled = {tuple(row) for row in df.select(*spec.partition_by).distinct().collect()}
    overwrite_partitions(df, spec, lake_root)
    clear_partitions(df.sparkSession, spec, lake_root, [key for key in keys if key not in filled])


def has_keys(columns: Sequence[str], keys: list[tuple]) -> Column:
    """Whether the values of ``columns`` are one of ``keys``; on partition columns, it prunes folders."""
    matches = [reduce(Column.__and__, [F.col(c).eqNullSafe(v) for c, v in zip(columns, key, strict=True)]) for key in keys]
    return reduce(Column.__or__, matches, F.lit(False))


def read_partitions(spark: SparkSession, spec: TableSpec, lake_root: str, keys: list[tuple]) -> DataFrame:
    """A lake table's rows in the partitions of ``keys``; no other folder is read."""
    stored = read_table_with_partitions(spark, spec, lake_root)
    return stored.filter(has_keys(spec.partition_copies, keys)).select(*spec.column_names)


def partition_files(spark: SparkSession, spec: TableSpec, lake_root: str) -> DataFrame:
    """(year, month, files, bytes): the data files of each partition, from the folder listing alone."""
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(table_dir(lake_root, spec))
    month = [F.col(c).cast("int").alias(name) for c, name in zip(spec.partition_copies, ("year", "month"), strict=True)]
    return listed.groupBy(*month).agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))


def read_table(spark: SparkSession, spec: TableSpec, lake_root: str) -> DataFrame:
    """A lake table's columns in stored order (partition copies left out).

    Filters on the partition copies (``rental_start_month_`` and so on) prune
    whole folders; use ``read_table_with_partitions`` to filter on them.
    """
    return read_table_with_partitions(spark, spec, lake_root).select(*spec.column_names)


def read_table_with_partitions(spark: SparkSession, spec: TableSpec, lake_root: str) -> DataFrame:
    """As ``read_table``, with the partition copies.  The declared types are used, so a table without rows can be read too."""
    types = {c.name: c.sql_type for c in spec.columns}
    columns = types | {f"{c}_": types[c] for c in spec.partition_by}
    return spark.read.schema(", ".join(f"{c} {t}" for c, t in columns.items())).parquet(table_dir(lake_root, spec))


def is_complete(spark: SparkSession, spec: TableSpec, lake_root: str) -> bool:
    """Whether the table's last write committed; one that stopped part-way leaves no ``_SUCCESS`` marker."""
    # Spark's readers skip empty files, so the marker is looked up in the file system.
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{table_dir(lake_root, spec)}/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def note_progress(spark: SparkSession, lake_root: str, written: list[str] | None) -> None:
    """Record which tables the running build has written; None once the build is over."""
    row = [(written is not None, written or [])]
    state = spark.createDataFrame(row, "running boolean, written array<string>")
    state.coalesce(1).write.mode("overwrite").parquet(f"{lake_root.rstrip('/')}/build_progress")


def unfinished_progress(spark: SparkSession, lake_root: str) -> list[str]:
    """The tables that a build which never ended had written; none if there is no such build."""
    try:
        state = spark.read.parquet(f"{lake_root.rstrip('/')}/build_progress").first()
    except AnalysisException:
        return []
    return list(state["written"]) if state and state["running"] else []


def read_or_empty(spark: SparkSession, spec: TableSpec, lake_root: str) -> DataFrame:
    """A lake table, or an empty one with its columns if nothing was ever written."""
    if table_exists(spark, spec, lake_root):
        return read_table(spark, spec, lake_root)
    return spark.createDataFrame([], ", ".join(f"{c.name} {c.sql_type}" for c in spec.columns))


def table_exists(spark: SparkSession, spec: TableSpec, lake_root: str) -> bool:
    try:
        spark.read.parquet(table_dir(lake_root, spec)).schema
        return True
    except AnalysisException:
        return False
