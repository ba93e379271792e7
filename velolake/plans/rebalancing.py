"""Station rebalancing needs: the fleet moves that keep a station between empty and full.

Every journey takes a bike out of its start station at its start minute and
puts one into its end station at its end minute.  Over a day, the bikes docked
at a station follow the running sum of these events from the opening level.
A van can add or remove bikes at any time; ``moves_needed`` is the least
number of bikes it must move so that the level stays within 0 and the
station's ``docking_points`` after every minute, the opening level being free
to choose.  ``lowest_level`` and ``highest_level`` are the extremes of the
running sum counted from an opening level of 0; their difference minus the
docks is a lower bound of the moves, reached when the day is one long drain
or fill.

The least moves come from one ordered pass over the day's minutes: keep the
interval of offsets (opening level plus moves so far) that has cost nothing
more yet; each minute allows only the offsets keeping the level within the
docks; where the two intervals overlap they narrow to the overlap, and where
they do not, the gap is moved and the interval shrinks to the nearest allowed
offset.  This greedy pass is exact for a level on a line.

Times are minute-grain, so events within one minute cannot be ordered: they
are netted into one step.  Arrivals count on the end date and departures on
the start date, like the daily net flow.

Scale: events are first combined per (station, day, minute) map-side, so each
station-day carries at most 1,440 steps whatever the journey volume -- a
station holding a large share of all journeys stays a bounded group -- and
the pass runs as a JVM-side higher-order ``aggregate`` over those sorted
steps.  The station list joins through a size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velolake.operators.broadcast import bounded_broadcast


def minute_events(facts: DataFrame) -> DataFrame:
    """(station_id, flow_date, minute, departures, arrivals, net) per station, day and minute.

    Only stations with a positive id and events with a known time count; id 0
    marks a journey with no end station.
    """
    ends = F.array(
        F.struct(
            F.col("start_station_id").alias("station_id"),
            F.col("rental_start_date").alias("at"),
            F.lit(-1).alias("delta"),
        ),
        F.struct(
            F.col("end_station_id").alias("station_id"),
            F.col("rental_end_date").alias("at"),
            F.lit(1).alias("delta"),
        ),
    )
    events = (
        facts.select(F.inline(ends))
        .where(F.col("station_id").isNotNull() & (F.col("station_id") > 0) & F.col("at").isNotNull())
        .select(
            "station_id",
            F.to_date("at").alias("flow_date"),
            F.date_trunc("minute", "at").alias("minute"),
            "delta",
        )
    )
    return events.groupBy("station_id", "flow_date", "minute").agg(
        F.count_if(F.col("delta") < 0).alias("departures"),
        F.count_if(F.col("delta") > 0).alias("arrivals"),
        F.sum("delta").alias("net"),
    )


def _long(value) -> F.Column:
    return F.lit(value).cast("long")


def _day_pass(steps: F.Column, docks: F.Column) -> F.Column:
    """Fold the sorted (minute, net) steps into the running extremes and the least moves."""
    init = F.struct(
        _long(0).alias("level"),
        _long(0).alias("low"),
        _long(0).alias("high"),
        _long(0).alias("lo"),
        docks.alias("hi"),
        _long(0).alias("moves"),
    )

    def step(acc, x):
        level = acc["level"] + x["net"]
        floor_ = -level  # smallest offset that keeps the station non-negative
        ceil_ = docks - level  # largest offset that keeps it within its docks
        below = acc["hi"] < floor_
        above = acc["lo"] > ceil_
        lo = F.when(below, floor_).when(above, ceil_).otherwise(F.greatest(acc["lo"], floor_))
        hi = F.when(below, floor_).when(above, ceil_).otherwise(F.least(acc["hi"], ceil_))
        moved = F.when(below, floor_ - acc["hi"]).when(above, acc["lo"] - ceil_).otherwise(_long(0))
        return F.struct(
            level.alias("level"),
            F.least(acc["low"], level).alias("low"),
            F.greatest(acc["high"], level).alias("high"),
            lo.alias("lo"),
            hi.alias("hi"),
            (acc["moves"] + moved).alias("moves"),
        )

    return F.aggregate(steps, init, step)


def station_rebalancing_needs(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station and day: flows, the running level extremes, docks and the least moves.

    ``docking_points`` is the largest count listed for the station id; a
    station absent from the list, listed without a count or with a negative
    count has NULL ``moves_needed``.
    """
    days = minute_events(facts).groupBy("station_id", "flow_date").agg(
        F.sum("departures").cast("long").alias("departures"),
        F.sum("arrivals").cast("long").alias("arrivals"),
        F.sum("net").cast("long").alias("net_inflow"),
        F.sort_array(F.collect_list(F.struct("minute", F.col("net").cast("long").alias("net")))).alias("_steps"),
    )
    docks = bounded_broadcast(
        stations.where(F.col("docking_station_id").isNotNull())
        .groupBy("docking_station_id")
        .agg(F.max("docking_points").alias("docking_points"))
    )
    joined = days.join(docks, days["station_id"] == docks["docking_station_id"], "left")
    known = F.col("docking_points").isNotNull() & (F.col("docking_points") >= 0)
    passed = joined.withColumn(
        "_pass", _day_pass(F.col("_steps"), F.coalesce(F.col("docking_points").cast("long"), _long(0)))
    )
    return passed.select(
        "station_id",
        "flow_date",
        "departures",
        "arrivals",
        "net_inflow",
        F.col("_pass.low").alias("lowest_level"),
        F.col("_pass.high").alias("highest_level"),
        F.col("docking_points").cast("int").alias("docking_points"),
        F.when(known, F.col("_pass.moves")).alias("moves_needed"),
    )
