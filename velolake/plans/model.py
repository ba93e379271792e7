"""The star schema as lazy DataFrames, for reports that need no written lake.

Reports read the same rows the lake tables hold, computed on the fly: the
staged facts (one fact-sized shuffle), the station and weather dimensions
(small, broadcast with a size check) and the located facts (facts plus both
ends' coordinates and the distance, from two broadcast lookups).  Because the
distance is computed on the fact rows themselves, reports that pair facts
with their distances need no fact-to-distance join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from velolake.operators.stations import locate_journeys
from velolake.plans import lake_build
from velolake.settings import DEFAULT_CUTOFF
from velolake.schemas import DIM_DAILY_WEATHER, DIM_DOCKING_STATIONS, FACT_JOURNEYS, TableSpec
from velolake.sources import lake, raw


@dataclass
class JourneyModel:
    journey_lines: DataFrame
    station_lines: DataFrame
    weather_docs: DataFrame
    cutoff: str = DEFAULT_CUTOFF
    lake_root: str | None = None

    @classmethod
    def from_source(cls, spark: SparkSession, source_dir: str, cutoff: str = DEFAULT_CUTOFF) -> "JourneyModel":
        return cls(
            raw.read_journeys(spark, source_dir),
            raw.read_station_list(spark, source_dir),
            raw.read_weather_docs(spark, source_dir),
            cutoff,
        )

    @classmethod
    def from_lake(cls, spark: SparkSession, source_dir: str, lake_root: str) -> "JourneyModel":
        """The model with its tables read from a built lake instead of staged again."""
        model = cls.from_source(spark, source_dir)
        model.lake_root = lake_root
        return model

    def _stored(self, spec: TableSpec) -> DataFrame | None:
        return lake.read_table(self.journey_lines.sparkSession, spec, self.lake_root) if self.lake_root else None

    @property
    def facts(self) -> DataFrame:
        return self._stored(FACT_JOURNEYS) or lake_build.fact_table(self.journey_lines, self.cutoff)

    @property
    def stations(self) -> DataFrame:
        return self._stored(DIM_DOCKING_STATIONS) or lake_build.station_dim_table(self.station_lines)

    @property
    def weather(self) -> DataFrame:
        return self._stored(DIM_DAILY_WEATHER) or lake_build.weather_dim_table(self.weather_docs)

    def time_dim(self, monday_first: bool = False, distinct: bool = False) -> DataFrame:
        return lake_build.time_dim_table(self.facts, monday_first=monday_first, distinct=distinct)

    def located(self, same_point_km: float | None = None) -> DataFrame:
        """Fact rows plus coordinates, ``has_distance`` and ``journey_distance_km``."""
        return locate_journeys(self.facts, self.stations, same_point_km=same_point_km)

    def distances(self, same_point_km: float | None = None) -> DataFrame:
        return lake_build.distance_table(self.facts, self.stations, same_point_km=same_point_km)
