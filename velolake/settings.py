"""Defaults shared by the jobs, and where a job may write its output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Journeys must start strictly after this wall-clock instant to enter the lake.
DEFAULT_CUTOFF = "2012-01-01 00:00:00"

# Mean Earth radius in kilometres used by the great-circle distance.
EARTH_RADIUS_KM = 6371.01

# Largest join side, in bytes of its rows as JSON text, that is sent to every
# executor.  Stations and weather days stay far below it; past it the join
# falls back to a shuffle join instead of risking executor memory.
MAX_BROADCAST_BYTES = 64 * 2**20

# Session settings that name the lake root and the warehouse database.
LAKE_ROOT_CONF = "velolake.lake.root"
WAREHOUSE_DB_CONF = "velolake.warehouse.database"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Jobs that must materialise data (lake tables, stream checkpoints, lineage
    cuts) write below this folder so every executor can reach it.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        # A local session runs every task on this machine, so a local folder is
        # shared by all of them; record it so later calls reuse it.
        path = tempfile.mkdtemp(prefix="velolake-")
        spark.conf.set("spark.checkpoint.dir", path)
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared folder, one per call."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def lake_root(spark: SparkSession) -> str:
    """The lake root: ``velolake.lake.root`` if set, else a fresh shared folder."""
    root = spark.conf.get(LAKE_ROOT_CONF, None)
    return root.rstrip("/") if root else fresh_dir(spark, "lake")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the checkpoint directory of the SparkContext at ``spark.checkpoint.dir``."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
