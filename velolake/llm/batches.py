"""How many texts travel to a Python worker at once."""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
SPARK_DEFAULT, TEXTS = "10000", "1000"


def send_few_texts(spark: SparkSession) -> None:
    """Lower the session's rows per Arrow batch, unless it has a setting of its own.

    Spark's default suits rows of numbers.  Executors and Python workers hold
    several copies of a batch, and keep that memory for later ones.
    """
    if spark.conf.get(SETTING) == SPARK_DEFAULT:
        spark.conf.set(SETTING, TEXTS)
