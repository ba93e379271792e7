"""Groups of stations that are used at the same hours of the day: k-means over hourly profiles."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velolake.settings import ensure_checkpoint_dir

HOURS = range(24)
RESTARTS = 32


def hourly_profiles(facts: DataFrame) -> DataFrame:
    """Per start station its departures and ``profile``: the share of them that starts in each hour."""
    starts = facts.filter("start_station_id is not null and start_station_id != 0")
    hour = F.hour("rental_start_date")
    counts = starts.groupBy(F.col("start_station_id").alias("station_id")).agg(
        F.count("*").alias("departures"), F.array(*[F.count_if(hour == h) for h in HOURS]).alias("_by_hour")
    )
    return counts.select("station_id", "departures", F.transform("_by_hour", lambda n: n / F.col("departures")).alias("profile"))


def split(profiles: np.ndarray, k: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Group numbers and distances to the groups' means, after one start from far-apart profiles."""
    centres = profiles[rng.integers(len(profiles))][None]
    while len(centres) < k:
        nearest = ((profiles[:, None] - centres) ** 2).sum(2).min(1)
        if not nearest.sum() > 1e-12:
            break  # fewer distinct profiles than groups
        centres = np.concatenate([centres, profiles[rng.choice(len(profiles), p=nearest / nearest.sum())][None]])
    groups = None
    while True:
        apart = ((profiles[:, None] - centres) ** 2).sum(2)
        now = apart.argmin(1)
        if groups is not None and (now == groups).all():
            return groups, np.sqrt(apart[np.arange(len(profiles)), groups])
        groups = now
        centres = np.array([profiles[groups == g].mean(0) if (groups == g).any() else c for g, c in enumerate(centres)])


def station_usage_groups(facts: DataFrame, k: int = 4, restarts: int = RESTARTS) -> DataFrame:
    """station_id, departures, usage_group (0 to k - 1) and distance_to_centre of every start station.

    Stations count once each, however busy.  The split with the least squared
    distances of ``restarts`` tries is returned; the tries run side by side.
    Each of them holds all profiles, of which there are as many as stations:
    about a thousand, and no more when journeys grow.
    """
    ensure_checkpoint_dir(facts.sparkSession)
    tries = hourly_profiles(facts).checkpoint().withColumn("seed", F.explode(F.sequence(F.lit(0), F.lit(restarts - 1))))

    def group(stations: pd.DataFrame) -> pd.DataFrame:
        stations = stations.sort_values("station_id")
        groups, distances = split(np.stack(stations["profile"]), k, np.random.default_rng(stations["seed"].iloc[0]))
        return stations[["seed", "station_id", "departures"]].assign(usage_group=groups, distance_to_centre=distances, cost=(distances**2).sum())

    found = tries.groupBy("seed").applyInPandas(
        group, "seed int, station_id int, departures long, usage_group int, distance_to_centre double, cost double"
    ).checkpoint()
    best = found.groupBy().agg(F.min(F.struct("cost", "seed")).alias("_best")).select(F.col("_best.seed").alias("seed"))
    return found.join(F.broadcast(best), "seed").select("station_id", "departures", "usage_group", "distance_to_centre")
