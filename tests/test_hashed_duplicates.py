"""Repeated rows are found by hash first, with the same counts as when whole rows are compared."""

from __future__ import annotations

import contextlib
import io
import re
from unittest import mock

import pytest
from pyspark.sql import functions as F

from velolake.plans import quality, warehouse


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="simple")
    return out.getvalue()


@pytest.mark.parametrize("hashing", ["own", "all alike"])
@pytest.mark.parametrize("max_repeated", [0, 100])
def test_rows_compared_by_hash_count_like_rows_compared_in_full(spark, hashing, max_repeated):
    nan = float("nan")
    rows = [(1, "a", 0.0), (1, "a", -0.0), (1, "A", 0.0), (2, None, nan), (2, None, nan), (None, None, None), (None, None, None), (3, "c", 1.0)]
    df = spark.createDataFrame(rows, "`a.b` int, text string, x double").withColumn("text", F.collate("text", "UTF8_LCASE"))
    same_hash = mock.patch.object(quality, "_hash_of", lambda columns: F.lit(7).cast("long"))
    with same_hash if hashing == "all alike" else contextlib.nullcontext():
        counted = quality.total_and_distinct_by_hash(df, max_repeated).first()
    assert tuple(counted) == tuple(quality._total_and_distinct(df).first()) == (8, 5)


def test_checking_a_table_shuffles_whole_rows_only_where_hashes_repeat(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS hashed_check")
    spark.sql("DROP TABLE IF EXISTS hashed_check.lines")
    spark.range(50).selectExpr("id % 49 AS id", "'x' AS text").write.saveAsTable("hashed_check.lines")
    checked = warehouse.check_table(spark, "hashed_check", "lines")
    assert tuple(checked.first()) == ("lines", 50, 49, True, False)
    assert "LeftSemi" in plan_of(checked)


def test_rows_per_rental_are_compared_in_tasks_of_bounded_size(spark):
    # Made-up journeys, of which one is stored three times and one has a second version.
    ids = spark.range(4000).select(F.col("id").alias("rental_id"), F.lit(1).alias("bike_id"))
    more = spark.createDataFrame([(7, 1), (7, 1), (8, 2)], ids.schema)
    facts = {"fact_journeys": ids.unionByName(more)}
    with mock.patch.object(quality, "ROWS_PER_TASK", 100):
        rows, keys = quality.duplicate_rows(facts), quality.duplicate_keys(facts)
    for checked in (rows, keys):
        exchanges = [line for line in plan_of(checked).splitlines() if "hashpartitioning" in line]
        assert len(exchanges) == 1 and re.search(r"hashpartitioning\(rental_id#\d+L, 41\)", exchanges[0])
    assert tuple(rows.first()) == ("fact_journeys", 4003, 4001, False)
    assert tuple(keys.first()) == ("fact_journeys", "rental_id", 4003, 4000, False)
