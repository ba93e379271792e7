"""Journey extract files whose columns differ in order and naming from file to file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velolake.operators.broadcast import bounded_broadcast
from velolake.schemas import JOURNEY_CSV_SCHEMA
from velolake.settings import ensure_checkpoint_dir

# Columns that a file may lack.
OPTIONAL = ("start_station_name", "end_station_name")


def _plain(name: Column) -> Column:
    """A column name without case, spaces, underscores and a byte order mark."""
    return F.regexp_replace(F.lower(name), r"[\s_\x{FEFF}]", "")


def _headers(spark: SparkSession, folder: str) -> DataFrame:
    """(file, header): the first line with any text of each file.

    Row numbers rise along a file's first block, which one task reads.
    """
    texts = spark.read.option("recursiveFileLookup", True).text(folder)
    lines = texts.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("_block"))
    numbered = lines.withColumn("_row", F.monotonically_increasing_id()).filter("_block = 0 and trim(value) != ''")
    return numbered.groupBy("file").agg(F.min_by("value", "_row").alias("header"))


def read_journey_csv_by_header(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The raw journey lines of all CSV files below ``folder``, and the files that can't be used.

    Every file starts with a header line.  Its columns are found by name,
    whatever their order, case, spaces and underscores; others are ignored, and
    of columns with the same name the first counts.  A file without one of the
    needed columns is left out as a whole and listed as (source_file,
    missing_columns).  Files without any line add nothing and aren't listed.
    Values must not span lines.  All files are read in one scan, however many
    layouts they have, after a scan for the headers.
    """
    ensure_checkpoint_dir(spark)
    headers = _headers(spark, folder).checkpoint()
    commas = headers.agg(F.max(F.length(F.regexp_replace("header", "[^,]", "")))).first()[0]
    cells = [f"c{i}" for i in range((commas or 0) + 1)]
    schema = ", ".join(f"{c} string" for c in cells)
    csv = {"escape": '"', "header": "false"}

    parsed = headers.select("file", F.from_csv("header", F.lit(schema), csv).alias("h"))
    names = parsed.select("file", F.array(*[F.col("h")[c] for c in cells]).alias("_names"))
    wanted = JOURNEY_CSV_SCHEMA.fieldNames()
    plain = F.transform("_names", _plain)
    places = {f"_at_{c}": F.array_position(plain, c.replace("_", "")) for c in wanted}
    missing = F.array_compact(F.array(*[F.when(F.coalesce(F.col(f"_at_{c}"), F.lit(0)) == 0, F.lit(c)) for c in wanted if c not in OPTIONAL]))
    files = names.withColumns(places).withColumn("missing_columns", missing)
    unusable = files.filter(F.size("missing_columns") > 0).select(F.col("file").alias("source_file"), "missing_columns")

    rows = spark.read.schema(schema).options(**csv, recursiveFileLookup=True).csv(folder).select(
        F.array(*cells).alias("_cells"),
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("arrived_at"),
    )
    usable = bounded_broadcast(files.filter(F.size("missing_columns") == 0).drop("missing_columns"))
    lines = rows.join(usable, F.col("source_file") == F.col("file")).filter(~F.col("_cells").eqNullSafe(F.col("_names")))
    values = [F.get("_cells", F.col(f"_at_{f.name}").cast("int") - 1).try_cast(f.dataType).alias(f.name) for f in JOURNEY_CSV_SCHEMA]
    return lines.select(*values, "source_file", "arrived_at"), unusable
