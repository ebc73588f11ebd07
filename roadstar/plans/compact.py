"""The slot-grain warehouse with 32-bit ids that are unique at any size.

Hashed ids need 60 bits and still meet by chance in very large tables. Here a
dimension row is numbered when it is first stored and keeps its number for
good: a refresh looks its rows up in the stored dimension by their natural key
and numbers only the new ones, in the order of their keys, from the highest id
on. So ids never clash, depend on nothing but the data of the refreshes, and run
out only after 2,147,483,647 rows of one dimension. Rows that a refresh no longer
finds stay stored, so that their ids are not given to others.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar import REGIONS
from roadstar.functions.timecols import epoch_seconds, from_epoch_seconds
from roadstar.operators.nearest import nearest_join
from roadstar.operators.numbering import number_rows
from roadstar.plans.accidents import dedup_accidents, make_parts, project_accidents, zips_for
from roadstar.plans.star import part_cells, place_dimension, sun_dimension, surviving_parts, time_dimension
from roadstar.plans.warehouse import TABLES_DDL, new_run, promote, published_folders, stage
from roadstar.plans.weather import weather_dimension
from roadstar.schemas import FACT_KEYS
from roadstar.session import ensure_checkpoint_dir
from roadstar.sources.inputs import read_accident_reports, read_weather_log

COMPACT_DATABASE = "roadstar_compact"

#: Natural key of every dimension, by the names its columns have in the facts.
DIMENSIONS = {
    "time": ("c_time", {"time": "time"}),
    "place": ("c_place", {"zipcode": "zipcode", "street": "street"}),
    "sun": ("c_sun", {"sunrise_sunset": "sunrise_sunset", "civil_twilight": "civil_twilight"}),
    "weather": ("c_weather", {"airport": "airport", "weather_time": "time", "temperature": "temperature",
                              "humidity": "humidity", "weather_condition": "weather_condition"}),
}
FACTS = "c_facts"


def join_on_key(rows: DataFrame, dimension: DataFrame, key: dict[str, str], how: str, *columns: str) -> DataFrame:
    """`rows` with `columns` of the dimension row of the same natural key, nulls equal; `key` maps row to dimension columns."""
    side = dimension.select(*[F.col(c).alias(f"_{c}") for c in key.values()], *columns)
    same = reduce(lambda a, b: a & b, [F.col(row).eqNullSafe(F.col(f"_{column}")) for row, column in key.items()])
    return rows.join(side, same, how).drop(*[f"_{c}" for c in key.values()])


def numbered_dimension(rows: DataFrame, stored: DataFrame | None, key: list[str]) -> DataFrame:
    """`rows` with an `id`: that of the stored row with the same key, or else the next free one, in the order of the keys.

    Stored rows that `rows` lacks are kept as they were.
    """
    if stored is None:
        return number_rows(rows, key, 1, "id")
    # One join tells known, new and gone rows apart, so `rows` are computed once.
    found = rows.select(F.struct(*rows.columns).alias("found"))
    old = stored.select(F.struct(*rows.columns).alias("old"), "id")
    same = reduce(lambda x, y: x & y, [F.col(f"found.{c}").eqNullSafe(F.col(f"old.{c}")) for c in key])
    ensure_checkpoint_dir(rows.sparkSession)
    merged = found.join(old, same, "full").select(F.coalesce("found", "old").alias("row"), "id").select("row.*", "id").checkpoint()
    highest = merged.agg(F.coalesce(F.max("id"), F.lit(0)).alias("id")).first()["id"]
    new = number_rows(merged.where("id is null").drop("id"), key, highest + 1, "id")
    return merged.where("id is not null").unionByName(new)


def refresh_compact(reports: DataFrame, zips: DataFrame, lines: DataFrame, database: str = COMPACT_DATABASE) -> None:
    """Rebuild the slot-grain warehouse in `database`; dimension rows stored there before keep their ids."""
    spark = reports.sparkSession
    folders, run = published_folders(spark, database), new_run(spark, database)
    projected = project_accidents(dedup_accidents(reports)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parts = make_parts(projected, "slots")
        found = {
            "time": time_dimension(parts).withColumn("time", from_epoch_seconds(F.col("id"))),
            "place": place_dimension(projected, zips),
            "sun": sun_dimension(parts),
            "weather": weather_dimension(lines),
        }
        written = {}
        for name, (table, key) in DIMENSIONS.items():
            folder = folders.get(table)
            stored = spark.read.schema(TABLES_DDL[table]).orc(folder) if folder else None
            written[name] = stage(numbered_dimension(found[name].drop("id"), stored, list(key.values())), run, table)
        # Cells get the ids of place, time and daylight before they are matched, and observations bring theirs along.
        cells = part_cells(surviving_parts(parts, written["place"])).withColumnRenamed("time_id", "second")
        for name in ("time", "place", "sun"):
            cells = join_on_key(cells, written[name].withColumnRenamed("id", f"{name}_id"), DIMENSIONS[name][1], "left", f"{name}_id")
        observations = written["weather"].select("airport", F.col("time").alias("weather_time"), F.col("id").alias("weather_id"))
        facts = nearest_join(cells.drop("time"), observations, by="airport", left_time="second", right_time="weather_time",
                             asked=parts.select("airport", epoch_seconds(F.col("time")).alias("second")))
        stage(facts, run, FACTS)
    finally:
        projected.unpersist()
    promote(spark, database, run, [table for table, _ in DIMENSIONS.values()] + [FACTS])


def compact_facts(spark: SparkSession, database: str = COMPACT_DATABASE) -> DataFrame:
    """The stored facts with the natural values of their dimension rows, accidents and ids."""
    folders = published_folders(spark, database)
    facts = spark.read.schema(TABLES_DDL[FACTS]).orc(folders[FACTS])
    for name, (table, key) in DIMENSIONS.items():
        dimension = spark.read.schema(TABLES_DDL[table]).orc(folders[table])
        facts = facts.join(dimension.select(F.col("id").alias(f"{name}_id"), *[F.col(c).alias(f) for f, c in key.items()]), f"{name}_id")
    return facts.select(*FACT_KEYS, "accidents", *[f"{name}_id" for name in DIMENSIONS])


def compact_id_refresh(spark: SparkSession, source_dir: str, database: str = COMPACT_DATABASE,
                       first: Iterable[str] = ("Central", "Eastern"), second: Iterable[str] = REGIONS) -> DataFrame:
    """Refresh over the first regions, then over the second; returns the facts stored last, with their 32-bit ids."""
    for regions in (first, second):
        refresh_compact(read_accident_reports(spark, source_dir, regions), zips_for(spark, source_dir),
                        read_weather_log(spark, source_dir), database)
    return compact_facts(spark, database)
