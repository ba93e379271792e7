"""How many journeys are under way at once: a sweep over their starts and ends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velolake.functions.calendar import ntz_micros


def peak_concurrent_journeys(facts: DataFrame) -> DataFrame:
    """Per date on which a journey starts: the most journeys under way in one minute, and the first such minute.

    A journey is under way from its start minute up to but not including its
    end minute, over any number of days.  Journeys without an end, or that end
    no later than they start, are left out.

    Starts and ends are netted per minute before the shuffle, so a day has at
    most 1,440 rows.  What a day begins with is the sum of all earlier days'
    changes, one row per day.
    """
    rides = facts.filter(F.col("rental_end_date") > F.col("rental_start_date")).select("rental_start_date", "rental_end_date")
    start_day = F.to_date("rental_start_date").cast("timestamp_ntz")
    changes = rides.select(
        F.inline(
            F.array(
                F.struct(F.col("rental_start_date").alias("minute"), F.lit(1).alias("change"), F.lit(1).alias("starts")),
                F.struct(F.col("rental_end_date").alias("minute"), F.lit(-1).alias("change"), F.lit(0).alias("starts")),
                # Midnight changes nothing, but the day's peak can stand there.
                F.struct(start_day.alias("minute"), F.lit(0).alias("change"), F.lit(0).alias("starts")),
            )
        )
    )
    netted = changes.groupBy("minute").agg(F.sum("change").alias("change"), F.sum("starts").alias("starts"))
    netted = netted.withColumn("use_date", F.to_date("minute"))
    earlier = Window.orderBy("use_date").rowsBetween(Window.unboundedPreceding, -1)
    days = netted.groupBy("use_date").agg(F.sum("change").alias("_day_change"), F.sum("starts").alias("_day_starts"))
    days = days.withColumn("_before", F.coalesce(F.sum("_day_change").over(earlier), F.lit(0))).filter("_day_starts > 0")
    upto = Window.partitionBy("use_date").orderBy("minute")
    under_way = netted.join(days, "use_date").withColumn("under_way", F.col("_before") + F.sum("change").over(upto))
    earliest_first = F.negative(ntz_micros("minute"))
    peak = F.max(F.struct("under_way", earliest_first.alias("earliness"), "minute")).alias("_peak")
    peaks = under_way.groupBy("use_date").agg(peak)
    return peaks.select("use_date", F.col("_peak.under_way").alias("peak_journeys"), F.col("_peak.minute").alias("peak_at"))
