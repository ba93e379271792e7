"""Staging of raw journey lines: parse, apply the start cutoff, keep one row per rental.

Filtering comes before the per-rental choice, so a rental with one line before
and one after the cutoff keeps the later line.  The choice is deterministic:
the line first by (bike_id, duration, start_station_id, start,
end_station_id, end), each ascending with NULLs last; NULL rental ids form one
group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velolake.functions.calendar import start_date_parts
from velolake.functions.parsing import (
    STANDARD_LAYOUTS,
    TOLERANT_LAYOUTS,
    TimeLayout,
    is_unparsed,
    parse_int,
    parse_wallclock,
    wallclock_literal,
)
from velolake.operators.dedup import first_per_key
from velolake.operators.replicate import replicate_rows
from velolake.schemas import FACT_COLUMNS, RAW_JOURNEY_COLUMNS
from velolake.settings import DEFAULT_CUTOFF

# Parsed values of a line, in the order that decides which line a rental keeps.
STAGE_ORDER = [
    "bike_id",
    "rental_duration_seconds",
    "start_station_id",
    "rental_start_date",
    "end_station_id",
    "rental_end_date",
]
PARSED_COLUMNS = ["rental_id", *STAGE_ORDER]
# Parsed values that replace a raw text column (the others keep their raw name).
PARSED_ONLY = [c for c in STAGE_ORDER if c not in RAW_JOURNEY_COLUMNS]
# Lines of one rental that a single task may sort; rentals with more are counted out.
MAX_SORTED_LINES = 100_000
RAW_TEXT_COLUMNS = tuple(c for c in RAW_JOURNEY_COLUMNS if c not in PARSED_COLUMNS)


def parse_journey_lines(
    lines: DataFrame,
    layouts: tuple[TimeLayout, ...] = STANDARD_LAYOUTS,
    trim: bool = False,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Typed values of each raw line; unparseable text becomes NULL.

    ``keep`` names raw columns to carry along unchanged (for example
    ``arrived_at`` for arrival-ordered choices).
    """
    return lines.select(
        F.col("rental_id"),
        F.col("bike_id"),
        parse_int("duration").alias("rental_duration_seconds"),
        F.col("start_station_id"),
        parse_wallclock("start_date", layouts, trim).alias("rental_start_date"),
        F.col("end_station_id"),
        parse_wallclock("end_date", layouts, trim).alias("rental_end_date"),
        *[F.col(c) for c in keep],
    )


def after_cutoff(parsed: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Lines starting strictly after the cutoff; NULL starts drop, no upper bound."""
    return parsed.where(F.col("rental_start_date") > wallclock_literal(cutoff))


def with_start_parts(df: DataFrame) -> DataFrame:
    return df.withColumns(start_date_parts())


def stage_journeys(
    lines: DataFrame,
    cutoff: str = DEFAULT_CUTOFF,
    layouts: tuple[TimeLayout, ...] = STANDARD_LAYOUTS,
    trim: bool = False,
) -> DataFrame:
    """One staged row per rental id, in fact-table columns."""
    parsed = after_cutoff(parse_journey_lines(lines, layouts, trim), cutoff)
    chosen = first_per_key(parsed, "rental_id", STAGE_ORDER)
    return with_start_parts(chosen).select(*FACT_COLUMNS)


def stage_journeys_multi_format(lines: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """As ``stage_journeys``, accepting the tolerant list of time layouts after trimming."""
    return stage_journeys(lines, cutoff, TOLERANT_LAYOUTS, trim=True)


def quarantine_rejected_journeys(lines: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Every raw line the fact table does not represent, with the reason it was dropped.

    ``null_start``, ``unparsed_start`` and ``before_cutoff`` are decided per
    line.  Among lines after the cutoff, each rental spares exactly one line
    whose parsed values equal its staged row; every other line is a
    ``duplicate``.  Lines are shuffled once, by rental, and sorted.  For rentals
    with very many lines, copies are counted by aggregation and expanded again
    with ``replicate_rows``, so that they never land in one task.  Quarantined
    lines plus fact rows equal the input line count.
    """
    parsed = parse_journey_lines(lines, keep=RAW_TEXT_COLUMNS).withColumn("_start_raw", F.col("start_date"))
    start = F.col("rental_start_date")
    reason = (
        F.when(F.col("_start_raw").isNull(), F.lit("null_start"))
        .when(is_unparsed("_start_raw", start), F.lit("unparsed_start"))
        .when(start <= wallclock_literal(cutoff), F.lit("before_cutoff"))
    )
    with_reason = parsed.withColumn("reason", reason)
    rejected = with_reason.where(F.col("reason").isNotNull()).select(*RAW_JOURNEY_COLUMNS, "reason")

    candidates = with_reason.where(F.col("reason").isNull()).select(*RAW_JOURNEY_COLUMNS, *PARSED_ONLY)
    # At most one id per so many lines.
    crowds = candidates.groupBy("rental_id").agg(F.count("*").alias("_n")).where(F.col("_n") > MAX_SORTED_LINES)
    crowds = F.broadcast(crowds.select(F.col("rental_id").alias("_crowd")))
    of_crowd = F.col("rental_id").eqNullSafe(F.col("_crowd"))
    order = [F.col(c).asc_nulls_last() for c in (*STAGE_ORDER, *RAW_JOURNEY_COLUMNS[1:])]
    place = F.row_number().over(Window.partitionBy("rental_id").orderBy(*order))
    sorted_out = candidates.join(crowds, of_crowd, "left_anti").withColumn("_place", place).where("_place > 1")
    counted_out = _beyond_one_per_rental(candidates.join(crowds, of_crowd, "left_semi"))
    duplicates = sorted_out.select(*RAW_JOURNEY_COLUMNS).unionByName(counted_out).withColumn("reason", F.lit("duplicate"))
    return rejected.unionByName(duplicates)


def _beyond_one_per_rental(candidates: DataFrame) -> DataFrame:
    """All lines but one per rental, for rentals with so many lines that no task can take all of one."""
    spared = first_per_key(candidates, "rental_id", [*STAGE_ORDER, *RAW_JOURNEY_COLUMNS[1:]]).select(
        F.col("rental_id").alias("_sid"),
        F.struct(*RAW_JOURNEY_COLUMNS).alias("_spared"),
    )
    copies = candidates.groupBy(*RAW_JOURNEY_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    marked = copies.join(spared, copies["rental_id"].eqNullSafe(spared["_sid"]), "left")
    is_spared = F.coalesce(F.struct(*[copies[c] for c in RAW_JOURNEY_COLUMNS]).eqNullSafe(F.col("_spared")), F.lit(False))
    extra = marked.select(
        *[copies[c] for c in RAW_JOURNEY_COLUMNS],
        (F.col("_n") - F.when(is_spared, 1).otherwise(0)).alias("_n"),
    )
    return replicate_rows(extra, "_n")


def journey_key_conflicts(lines: DataFrame) -> DataFrame:
    """Rental ids delivered on several lines whose parsed values disagree.

    All lines count (no cutoff).  A version is the parsed tuple, NULL equal to
    NULL; exact repeats alone are no conflict.  Versions are counted with a
    two-level aggregation (distinct versions per rental, then per rental), both
    combined map-side.
    """
    parsed = parse_journey_lines(lines, keep=("arrived_at",)).where(F.col("rental_id").isNotNull())
    per_version = parsed.groupBy("rental_id", *STAGE_ORDER).agg(
        F.count(F.lit(1)).alias("_lines"),
        F.min("arrived_at").alias("_first"),
        F.max("arrived_at").alias("_last"),
    )
    return (
        per_version.groupBy("rental_id")
        .agg(
            F.sum("_lines").alias("line_count"),
            F.count(F.lit(1)).alias("distinct_versions"),
            F.min("_first").alias("first_arrived_at"),
            F.max("_last").alias("last_arrived_at"),
        )
        .where(F.col("distinct_versions") >= 2)
    )
