"""The warehouse: Spark catalog tables loaded from the lake, then checked.

``reset_warehouse`` leaves five empty typed tables (``VARCHAR(255)`` and
``NOT NULL`` in their DDL) stored at a location the caller names.
``load_warehouse`` validates each lake table first -- a Parquet catalog table
does not enforce ``NOT NULL`` -- and appends only tables without violations,
matching columns by name; rejected tables keep their earlier rows.  Loading
is an append, so a second load doubles the tables and the duplicate check
reports it.

``reload_warehouse`` replaces the contents instead: it loads the rows that keep
the constraints, sets the others aside with the rules they break, and swaps
each table in once it is complete.  ``check_warehouse`` checks any warehouse,
whatever its tables are.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velolake.plans.quality import _total_and_distinct, _violation, constraint_rules, total_and_distinct_by_hash
from velolake.schemas import STAR_SCHEMA, TABLES, TableSpec

DEFAULT_DATABASE = "velolake_warehouse"
# Rows per bucket of the tables that are bucketed on rental_id, about: a bucket is one file and one join task.
ROWS_PER_BUCKET = 4_000_000


def qualified(database: str, table: str) -> str:
    return f"`{database}`.`{table}`"


def buckets_for(rows: int) -> int:
    """Buckets for a table of ``rows`` rows: a power of two, so that tables of unlike size still join bucket by bucket."""
    return 1 << max(3, (rows // ROWS_PER_BUCKET).bit_length())


def _create_table(spark: SparkSession, name: str, spec: TableSpec, path: str, buckets: int) -> None:
    bucketing = f"CLUSTERED BY ({spec.bucket_by}) INTO {buckets} BUCKETS " if spec.bucket_by else ""
    spark.sql(f"CREATE TABLE {name} ({spec.ddl_columns()}) USING parquet {bucketing}LOCATION '{path}'")


def _insert(df: DataFrame, spec: TableSpec, name: str, buckets: int) -> None:
    """Append ``df`` by column name; rows of a bucket go to one task, so that each bucket gets one file."""
    rows = df.select(*spec.column_names)
    if spec.bucket_by:
        rows = rows.repartition(buckets, spec.bucket_by)
    rows.write.insertInto(name)


def reset_warehouse(spark: SparkSession, location: str, database: str = DEFAULT_DATABASE, rows: int = 0) -> DataFrame:
    """Drop and recreate the five warehouse tables, empty, below ``location``, for about ``rows`` journeys.

    Dropping a table leaves its files where they are, so every reset uses a
    new folder; the files of earlier loads stay until their owner removes them.
    """
    folder = f"{location.rstrip('/')}/load-{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for spec in STAR_SCHEMA:
        name = qualified(database, spec.name)
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        _create_table(spark, name, spec, f"{folder}/{spec.name}", buckets_for(rows))
    return list_tables(spark, database)


def list_tables(spark: SparkSession, database: str = DEFAULT_DATABASE) -> DataFrame:
    """The warehouse's tables, without views and temporary tables."""
    names = [t.name for t in spark.catalog.listTables(database) if not t.isTemporary and t.tableType != "VIEW"]
    return spark.createDataFrame([(n,) for n in sorted(names)], "table_name string")


def load_warehouse(
    spark: SparkSession, lake_tables: Mapping[str, DataFrame], database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Validate and append each lake table, then count and duplicate-check the warehouse.

    One row per table: ``loaded``, ``rows_loaded``, then from the warehouse
    table after the load ``row_count``, ``distinct_count``, ``count_passed``
    and ``duplicates_passed``.
    """
    report = []
    for name, df in lake_tables.items():
        spec = TABLES[name]
        rules = constraint_rules(name)
        figures = df.agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count_if(_violation(c, r)).alias(f"_{i}") for i, (c, r) in enumerate(rules)],
        ).first()
        violations = sum(figures[f"_{i}"] for i in range(len(rules)))
        loaded = violations == 0
        if loaded:
            _insert(df, spec, qualified(database, name), buckets_for(figures["rows"]))
        after = _total_and_distinct(spark.table(qualified(database, name))).first()
        report.append(
            (
                name,
                loaded,
                int(figures["rows"]) if loaded else 0,
                int(after["row_count"]),
                int(after["distinct_count"]),
                int(after["row_count"]) > 0,
                int(after["distinct_count"]) == int(after["row_count"]),
            )
        )
    return spark.createDataFrame(
        report,
        "table_name string, loaded boolean, rows_loaded bigint, row_count bigint, distinct_count bigint, "
        "count_passed boolean, duplicates_passed boolean",
    )


def reload_warehouse(
    spark: SparkSession, lake_tables: Mapping[str, DataFrame], location: str, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Replace the contents of the warehouse tables by the lake's rows that keep the constraints, then check them.

    Other rows go to ``set_aside/<table>`` below ``location``, each once, with
    the rules it breaks in ``broken_rules``.  A table is filled beside the old
    one and takes its name when it is complete, so a stopped run leaves the old
    rows and another run starts over.  Files of earlier loads stay until their
    owner removes them.

    One row per table: ``rows_loaded`` and ``rows_set_aside``, then, from the
    warehouse table after the load, ``row_count``, ``distinct_count``,
    ``count_passed`` and ``duplicates_passed``.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    folder = f"{location.rstrip('/')}/load-{uuid.uuid4().hex[:12]}"
    parts = []
    for table, df in lake_tables.items():
        spec = TABLES[table]
        broken = [F.when(_violation(c, rule), F.lit(f"{c} {rule}")) for c, rule in constraint_rules(table)]
        rules = F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")
        judged = df.select(*spec.column_names).withColumn("broken_rules", rules)
        count = F.count_if(F.size("broken_rules") == 0).alias("good"), F.count_if(F.size("broken_rules") > 0).alias("bad")
        good, bad = judged.agg(*count).first()
        judged.filter(F.size("broken_rules") > 0).write.mode("overwrite").parquet(f"{location.rstrip('/')}/set_aside/{table}")

        name, filling = qualified(database, table), qualified(database, f"{table}_filling")
        spark.sql(f"DROP TABLE IF EXISTS {filling}")
        _create_table(spark, filling, spec, f"{folder}/{table}", buckets_for(good))
        _insert(judged.filter(F.size("broken_rules") == 0), spec, filling, buckets_for(good))
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"ALTER TABLE {filling} RENAME TO {name}")
        loaded = F.lit(good).cast("long").alias("rows_loaded"), F.lit(bad).cast("long").alias("rows_set_aside")
        parts.append(check_table(spark, database, table).select("table_name", *loaded, *CHECKS))
    return reduce(DataFrame.unionByName, parts)


CHECKS = ("row_count", "distinct_count", "count_passed", "duplicates_passed")


def check_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Whether one table, of any columns, is filled and free of repeated rows."""
    name = qualified(database, table)
    # Equal rows of a bucketed table share a bucket, so they are compared without a shuffle.
    bucketed = any(c.isBucket for c in spark.catalog.listColumns(name))
    counted = (_total_and_distinct if bucketed else total_and_distinct_by_hash)(spark.table(name))
    return counted.select(
        F.lit(table.lower()).alias("table_name"),
        "row_count",
        "distinct_count",
        (F.col("row_count") > 0).alias("count_passed"),
        (F.col("distinct_count") == F.col("row_count")).alias("duplicates_passed"),
    )


def check_warehouse(spark: SparkSession, database: str = DEFAULT_DATABASE) -> DataFrame:
    """``check_table`` of every table that the warehouse turns out to hold; no rows for an empty warehouse."""
    none = spark.createDataFrame([], "table_name string, row_count long, distinct_count long, count_passed boolean, duplicates_passed boolean")
    names = [r["table_name"] for r in list_tables(spark, database).collect()]
    return reduce(DataFrame.unionByName, [check_table(spark, database, name) for name in names], none)
