"""Dimensions, the nearest-weather match, the star lookup and the fact cells.

Ids are deterministic hashes of natural keys (see functions.keys), so a fact
computes its place, daylight and weather ids in place; the time id is the epoch
second. The only lookup that still needs a join is the place lookup, because it
filters: a part survives only if its (street, zip code) is a place of the
dimension. The daylight lookup reduces to both labels being non-null (every
observed pair is in the daylight dimension), and the weather lookup is the
nearest match itself.

Filters that decide whether a part survives are applied before the nearest
join, which is the expensive step; they do not change which observation a
surviving part matches.

Which observations a part matches depends on its station and time alone. So
parts are summed up into cells first, and whole cells are matched: a station
that reports often at the same time multiplies rows only in the result.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadstar import REGIONS
from roadstar.functions.keys import surrogate_key
from roadstar.functions.timecols import calendar_fields, epoch_seconds
from roadstar.operators.nearest import count_nearest, nearest_join, nearest_seconds, seconds_of
from roadstar.plans.accidents import dedup_accidents, make_parts, part_seconds, project_accidents, zips_for
from roadstar.plans.weather import weather_dimension
from roadstar.schemas import FACT_KEYS
from roadstar.sources.inputs import read_accident_reports, read_weather_log

MATCH_COLUMNS = ["id", "time", "airport", "weather_time", "temperature", "humidity",
                 "weather_condition", "gap_seconds"]
STAR_COLUMNS = ["id", "time", "time_id", "weight", "severity", "distance", "street", "zipcode",
                "is_intersection", "is_traffic_signal", "sunrise_sunset", "civil_twilight",
                "airport", "weather_time", "temperature", "humidity", "weather_condition"]
FACT_COLUMNS = FACT_KEYS + ["accidents", "sum_severity", "sum_distance", "sum_weight"]
FACT_ID_KEYS = ["is_intersection", "is_traffic_signal", "time_id", "place_id", "sun_id", "weather_id"]
STORED_MEASURES = ["accidents_per_three_hour", "sum_severity", "sum_distance", "sum_parts_accidents"]
CELL_KEYS = [k for k in FACT_KEYS if k not in ("weather_time", "temperature", "humidity", "weather_condition")]


def place_key(street: Column, zipcode: Column) -> Column:
    """Surrogate id of a place, from its street and zip code."""
    return surrogate_key([(street, T.StringType()), (zipcode, T.StringType())])


def sun_key(sunrise_sunset: Column, civil_twilight: Column) -> Column:
    """Surrogate id of a daylight pair."""
    return surrogate_key([(sunrise_sunset, T.StringType()), (civil_twilight, T.StringType())])


def place_dimension(accidents: DataFrame, zips: DataFrame) -> DataFrame:
    """Distinct (street, zip) of accidents whose zip is in the gazetteer, with its geography.

    The distinct runs before the join, so the join sees one row per place.
    """
    places = accidents.select("street", "zipcode").where(F.col("zipcode").isNotNull()).distinct()
    geo = zips.select("zipcode", "city", "county", "state")
    joined = places.join(geo, "zipcode")
    return joined.select("street", "city", "county", "state", "zipcode",
                         place_key(F.col("street"), F.col("zipcode")).alias("id"))


def time_dimension(parts: DataFrame) -> DataFrame:
    """Observed part times with calendar fields, keyed by epoch second."""
    times = parts.select("time").where(F.col("time").isNotNull()).distinct()
    return times.select(*calendar_fields(F.col("time")), epoch_seconds(F.col("time")).alias("id"))


def sun_dimension(parts: DataFrame) -> DataFrame:
    """Observed (sunrise_sunset, civil_twilight) pairs among parts, nulls included, with ids."""
    pairs = parts.select("sunrise_sunset", "civil_twilight").distinct()
    return pairs.withColumn("id", sun_key(F.col("sunrise_sunset"), F.col("civil_twilight")))


def _observations(weather_dim: DataFrame) -> DataFrame:
    return weather_dim.select("airport", F.col("time").alias("weather_time"), "temperature",
                              "humidity", "weather_condition")


def nearest_match(parts: DataFrame, weather_dim: DataFrame, ties: str = "all",
                  tolerance: int | None = None, asked: DataFrame | None = None) -> DataFrame:
    """Each part with the complete observations at its airport nearest in time.

    `asked` may name a frame that is cheaper to read and holds at least the
    airports and times of the parts.

    Keeps all columns of the part plus weather_time, temperature, humidity,
    weather_condition and gap_seconds.
    """
    tie_order = ["weather_time", "temperature", "humidity", "weather_condition"]
    return nearest_join(parts, _observations(weather_dim), by="airport", left_time="time",
                        right_time="weather_time", ties=ties, tie_order=tie_order,
                        tolerance=tolerance, asked=asked)


def nearest_gaps(parts: DataFrame, weather_dim: DataFrame) -> DataFrame:
    """(id, time, gap_seconds): each part's smallest gap to an observation at its airport."""
    left = parts.select("id", "time", "airport", epoch_seconds(F.col("time")).alias("t"))
    right = weather_dim.select("airport", epoch_seconds(F.col("time")).alias("rt"))
    gaps = nearest_seconds(left.select("airport", "t"), right, by="airport") \
        .groupBy("airport", "t").agg(F.min("gap").alias("gap_seconds"))
    return left.join(gaps, ["airport", "t"]).select("id", "time", "gap_seconds")


def surviving_parts(parts: DataFrame, place_dim: DataFrame) -> DataFrame:
    """Parts whose place is in the place dimension and whose daylight pair is complete."""
    places = place_dim.select("street", "zipcode").where(
        F.col("street").isNotNull() & F.col("zipcode").isNotNull())
    kept = parts.where(F.col("sunrise_sunset").isNotNull() & F.col("civil_twilight").isNotNull())
    return kept.join(places, ["street", "zipcode"], "left_semi")


def matched_star(survivors: DataFrame, weather_dim: DataFrame, asked: DataFrame | None = None) -> DataFrame:
    """Parts that passed the place and daylight lookups, with their matched observation."""
    matched = nearest_match(survivors, weather_dim, asked=asked)
    return matched.withColumn("time_id", epoch_seconds(F.col("time"))).select(*STAR_COLUMNS)


def part_cells(parts: DataFrame, *more: Column) -> DataFrame:
    """Accidents, severity, distance and weight, and `more` aggregates, per fact key without the weather.

    Parts without a station match no observation and are left out. Cells lie
    by station and `time_id`, as the nearest match needs them.
    """
    placed = parts.where(F.col("airport").isNotNull()).withColumn("time_id", epoch_seconds(F.col("time")))
    return placed.repartition("airport", "time_id").groupBy(*CELL_KEYS, "time_id").agg(
        F.count(F.lit(1)).alias("accidents"),
        F.sum("severity").cast("long").alias("sum_severity"),
        F.sum("distance").alias("sum_distance"),
        F.sum("weight").alias("sum_weight"),
        *more,
    )


def asked_times(parts: DataFrame) -> DataFrame:
    """(airport, time_id) of parts, whose times may be epoch seconds already."""
    return parts.select("airport", seconds_of(parts, "time").alias("time_id"))


def matched_facts(survivors: DataFrame, weather_dim: DataFrame, asked: DataFrame | None = None, *more: Column,
                  ties: str = "all") -> DataFrame:
    """Fact cells of parts that passed the place and daylight lookups: one row per cell and nearest observation.

    `weather_dim` holds every observation once, so no two rows share a fact
    key. `asked` and `ties` are as in `nearest_match`.
    """
    asked = asked_times(survivors if asked is None else asked)
    return nearest_join(part_cells(survivors, *more), _observations(weather_dim), by="airport", left_time="time_id",
                        right_time="weather_time", ties=ties, asked=asked).drop("time_id", "gap_seconds")


def fact_totals(survivors: DataFrame, weather_dim: DataFrame, asked: DataFrame | None = None) -> DataFrame:
    """The facts summed up over the weather: one row per cell, counted once for each of its nearest observations.

    Observations are only counted, so ties cost nothing.
    """
    asked = asked_times(survivors if asked is None else asked)
    cells = count_nearest(part_cells(survivors), _observations(weather_dim), by="airport", left_time="time_id",
                          right_time="weather_time", name="observations", asked=asked)
    measures = ("accidents", "sum_severity", "sum_distance", "sum_weight")
    return cells.select(*CELL_KEYS, *[(F.col(m) * F.col("observations")).alias(m) for m in measures])


def stored_cells(parts: DataFrame) -> DataFrame:
    """Cells with the ids of their place, time and daylight pair, and their station, to be given observations."""
    return part_cells(parts).select(
        "airport", "time_id", "is_intersection", "is_traffic_signal",
        place_key(F.col("street"), F.col("zipcode")).alias("place_id"),
        sun_key(F.col("sunrise_sunset"), F.col("civil_twilight")).alias("sun_id"),
        F.col("accidents").cast("double").alias("accidents_per_three_hour"),
        F.col("sum_severity").cast("double").alias("sum_severity"),
        F.col("sum_distance").cast("double").alias("sum_distance"),
        F.col("sum_weight").cast("double").alias("sum_parts_accidents"),
    )


def stored_facts(parts: DataFrame, weather_dim: DataFrame, place_dim: DataFrame) -> DataFrame:
    """Facts of parts in the stored f_facts layout, looked up in the stored places and observations."""
    observations = weather_dim.select("airport", F.col("time").alias("weather_time"), F.col("id").alias("weather_id"))
    asked = asked_times(parts)
    return fact_rows(nearest_join(stored_cells(surviving_parts(parts, place_dim)), observations, by="airport",
                                  left_time="time_id", right_time="weather_time", asked=asked))


def fact_rows(keyed: DataFrame) -> DataFrame:
    """Cells with their `weather_id` in the stored f_facts layout."""
    return keyed.select(*FACT_ID_KEYS, *STORED_MEASURES).withColumn("id", surrogate_key([
        (F.col("is_intersection"), T.BooleanType()),
        (F.col("is_traffic_signal"), T.BooleanType()),
        (F.col("time_id"), T.LongType()),
        (F.col("place_id"), T.LongType()),
        (F.col("sun_id"), T.LongType()),
        (F.col("weather_id"), T.LongType()),
    ]))


def hotspots(facts: DataFrame, threshold: int = 3) -> DataFrame:
    """Fact cells with strictly more than `threshold` accidents."""
    return facts.where(F.col("accidents") > F.lit(threshold))


@dataclass
class StarInputs:
    """Lazy DataFrames the star jobs are built from."""

    projected: DataFrame
    zips: DataFrame
    weather_dim: DataFrame
    reports: DataFrame  # the accidents before deduplication

    def parts(self, grain: str) -> DataFrame:
        return make_parts(self.projected, grain)

    def place_dim(self) -> DataFrame:
        return place_dimension(self.projected, self.zips)

    def star(self, grain: str) -> DataFrame:
        """The star lookup, with places and daylight looked up once an accident, before it is split into parts.

        The place of an accident is in the dimension exactly if it has a street
        and its zip code is in the gazetteer.
        """
        return matched_star(*self._known_parts(grain))

    def facts(self, grain: str, *more: Column, ties: str = "all") -> DataFrame:
        return matched_facts(*self._known_parts(grain), *more, ties=ties)

    def totals(self, grain: str) -> DataFrame:
        """The facts summed up over the weather, for reports that don't ask for it."""
        return fact_totals(*self._known_parts(grain))

    def _known_parts(self, grain: str) -> tuple[DataFrame, DataFrame, DataFrame]:
        known = self.zips.select("zipcode").distinct()
        accidents = self.projected.where("street is not null and sunrise_sunset is not null and civil_twilight is not null") \
            .join(known, "zipcode", "left_semi")
        asked = part_seconds(project_accidents(self.reports), grain)
        return make_parts(accidents, grain), self.weather_dim, asked


def star_inputs(spark: SparkSession, source_dir: str, regions: Iterable[str] = REGIONS) -> StarInputs:
    reports = read_accident_reports(spark, source_dir, regions)
    return StarInputs(
        projected=project_accidents(dedup_accidents(reports)),
        reports=reports,
        zips=zips_for(spark, source_dir),
        weather_dim=weather_dimension(read_weather_log(spark, source_dir)),
    )
