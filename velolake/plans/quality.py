"""Quality checks of the star-schema tables and load-constraint validation.

Each check reports rather than fails: it returns one row per table with the
figures and a ``passed`` flag.  Every table is scanned once per check; total
and distinct counts come from the same pass.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, DateType, NumericType, StringType, TimestampNTZType, TimestampType

from velolake.functions.text import code_point_length
from velolake.schemas import TABLES
from velolake.settings import MAX_BROADCAST_BYTES, ensure_checkpoint_dir

# Rows of a table with one row per rental that a task compares, about.
ROWS_PER_TASK = 1_000_000


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def record_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, row_count, passed = row_count > 0) per table."""
    return _union(
        [
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count", (F.col("row_count") > 0).alias("passed")
            )
            for name, df in tables.items()
        ]
    )


def _exact_columns(df: DataFrame) -> list[Column]:
    """All columns under neutral names, texts compared exactly, whatever collation their column has."""
    columns = []
    for i, field in enumerate(df.schema.fields):
        column = F.col(f"`{field.name}`")
        exact = F.collate(column, "UTF8_BINARY") if isinstance(field.dataType, StringType) else column
        columns.append(exact.alias(f"_{i}"))
    return columns


def _total_and_distinct(df: DataFrame) -> DataFrame:
    """Total rows and distinct whole rows (NULL equals NULL, NaN equals NaN) in one pass.

    Rows are grouped by all columns with their multiplicity, combined
    map-side, so many copies of one row shrink before the shuffle.
    """
    groups = df.groupBy(*_exact_columns(df)).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_count"),
    )


# Types whose equal values always have equal hashes.
HASHABLE = (BinaryType, BooleanType, DateType, NumericType, StringType, TimestampNTZType, TimestampType)


def _hash_of(columns: list[Column]) -> Column:
    return F.xxhash64(*columns)


def total_and_distinct_by_hash(df: DataFrame, max_repeated: int = MAX_BROADCAST_BYTES // 32) -> DataFrame:
    """As ``_total_and_distinct``, for tables with few repeated rows: whole rows are shuffled only where their hash repeats.

    A row whose hash no other row has is distinct.  The others are compared in
    full, so rows that merely share a hash still count as different.  If more
    than ``max_repeated`` hashes repeat, all rows are compared in full.
    """
    if not all(isinstance(field.dataType, HASHABLE) for field in df.schema.fields):
        return _total_and_distinct(df)
    ensure_checkpoint_dir(df.sparkSession)
    rows = df.select(*_exact_columns(df))
    hashed = rows.withColumn("_hash", _hash_of([F.col(c) for c in rows.columns]))
    repeated = hashed.groupBy("_hash").agg(F.count("*").alias("_n")).filter("_n > 1").checkpoint()
    copies, hashes = repeated.agg(F.coalesce(F.sum("_n"), F.lit(0)), F.count("*")).first()
    if hashes > max_repeated:
        return _total_and_distinct(df)
    compared = hashed.join(F.broadcast(repeated.select("_hash")), "_hash", "left_semi").drop("_hash")
    single = df.count() - copies
    return _total_and_distinct(compared).select(*[(F.col(c) + F.lit(single)).alias(c) for c in ("row_count", "distinct_count")])


def _dealt_by_rental(name: str, df: DataFrame) -> DataFrame:
    """Rows of a table that is bucketed by rental, dealt by rental to tasks of bounded size; other tables as they are.

    Such rows hardly repeat, so grouping them where they are read would keep
    nearly all rows of a task in memory, and lake files hold very many in few bytes.
    """
    spec = TABLES.get(name)
    if not spec or not spec.bucket_by:
        return df
    tasks = max(df.count() // ROWS_PER_TASK + 1, df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(tasks, spec.bucket_by)


def duplicate_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, row_count, distinct_count, passed = distinct_count == row_count)."""
    return _union(
        [
            _total_and_distinct(_dealt_by_rental(name, df)).select(
                F.lit(name).alias("table_name"),
                "row_count",
                "distinct_count",
                (F.col("distinct_count") == F.col("row_count")).alias("passed"),
            )
            for name, df in tables.items()
        ]
    )


def duplicate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Whether each table repeats its documented primary key (NULL counts as one value)."""
    parts = []
    for name, df in tables.items():
        key = TABLES[name].key
        groups = _dealt_by_rental(name, df).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            groups.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("row_count"),
                F.count(F.lit(1)).alias("distinct_keys"),
            ).select(
                F.lit(name).alias("table_name"),
                F.lit(key).alias("key_column"),
                "row_count",
                "distinct_keys",
                (F.col("distinct_keys") == F.col("row_count")).alias("passed"),
            )
        )
    return _union(parts)


def constraint_rules(table_name: str) -> list[tuple[str, str]]:
    """(column_name, rule) pairs the warehouse enforces for a table."""
    rules = []
    for c in TABLES[table_name].columns:
        if c.not_null:
            rules.append((c.name, "not_null"))
        if c.max_length:
            rules.append((c.name, f"max_length_{c.max_length}"))
    return rules


def _violation(column: str, rule: str):
    if rule == "not_null":
        return F.col(column).isNull()
    limit = int(rule.rsplit("_", 1)[1])
    return F.coalesce(code_point_length(column) > limit, F.lit(False))


def load_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, rule, violations) for every rule, in one scan per table."""
    parts = []
    for name, df in tables.items():
        rules = constraint_rules(name)
        if not rules:
            continue
        counts = df.agg(*[F.count_if(_violation(c, r)).alias(f"_{i}") for i, (c, r) in enumerate(rules)])
        stacked = F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule"), F.col(f"_{i}").alias("violations"))
                for i, (c, r) in enumerate(rules)
            ]
        )
        parts.append(counts.select(F.lit(name).alias("table_name"), F.inline(stacked)))
    return _union(parts)
