"""Earlier refreshes of a warehouse: read them, compare them, and remove those no longer needed.

Each run publishes its tables by a record of its own, so every record is a
version: the warehouse as it was when that run ended. Versions stay readable
until their files go. A process may remove only what it stored itself, so the
versions that a `WarehouseHistory` can forget are those it made.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.plans.accidents import zips_for
from roadstar.plans.warehouse import (
    PUBLISHED,
    TABLES_DDL,
    database_folder,
    facts_with_natural_keys,
    new_run,
    published_records,
    rebuild_from,
)
from roadstar.schemas import FACT_KEYS
from roadstar.sources.inputs import read_accident_reports, read_weather_log

HISTORY_DATABASE = "roadstar_history"
REFRESHES = (("Mountain",), ("Central", "Eastern", "Mountain"), ("Eastern", "Mountain", "Pacific"))


def versions(spark: SparkSession, database: str) -> DataFrame:
    """(version, published_at, tables): what each run published, to be read with `version=` of the warehouse readers."""
    return published_records(spark, database).groupBy(F.col("run").alias("version"), F.timestamp_seconds("published_at").alias("published_at")) \
        .agg(F.array_sort(F.collect_list("table_name")).alias("tables"))


class WarehouseHistory:
    """Refreshes of one warehouse, each readable as a whole until it is forgotten."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark, self.database = spark, database
        self._runs: list[str] = []

    @property
    def versions(self) -> list[str]:
        """The versions made here that are still stored, oldest first."""
        return [run.rsplit("/", 1)[1] for run in self._runs]

    def refresh(self, reports: DataFrame, zips: DataFrame, lines: DataFrame, grain: str = "start") -> str:
        """Rebuild the warehouse as a new version; returns its name."""
        run = new_run(self.spark, self.database)
        rebuild_from(reports, zips, lines, self.database, grain, run=run)
        self._runs.append(run)
        return self.versions[-1]

    def facts(self, version: str) -> DataFrame:
        """The facts of a version, translated by its own dimensions."""
        return facts_with_natural_keys(self.spark, self.database, version)

    def forget_oldest(self) -> None:
        """Remove the oldest version made here and those of its tables that no other version names.

        The record goes first, so that no reader finds a version without its
        files. The newest version can't be removed.
        """
        if len(self._runs) < 2:
            raise ValueError("the newest version stays")
        run = self._runs.pop(0)
        self._remove(f"{database_folder(self.spark, self.database)}/{PUBLISHED}/{run.rsplit('/', 1)[1]}")
        named = {r.folder for r in published_records(self.spark, self.database).select("folder").distinct().collect()}
        own = {f"{run}/{table}" for table in TABLES_DDL}
        for folder in own - named if own & named else {run}:
            self._remove(folder)

    def _remove(self, folder: str) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def fact_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Fact cells that only one of two versions has, or that differ in accidents or severity.

    Cells meet by their natural keys, nulls being equal, in one aggregate.
    """
    measures = {"accidents": "accidents", "severity": "sum_severity"}
    sides = [facts.select(*FACT_KEYS, *[(F.col(column) if side == mine else F.lit(None).cast("long")).alias(f"{side}_{name}")
                                        for name, column in measures.items() for side in ("old", "new")])
             for mine, facts in (("old", old), ("new", new))]
    counted = [f"{side}_{name}" for name in measures for side in ("old", "new")]
    cells = sides[0].unionByName(sides[1]).groupBy(*FACT_KEYS).agg(*[F.max(c).alias(c) for c in counted])
    change = F.when(F.col("old_accidents").isNull(), "added").when(F.col("new_accidents").isNull(), "removed") \
        .when((F.col("old_accidents") != F.col("new_accidents")) | (F.col("old_severity") != F.col("new_severity")), "changed")
    return cells.withColumn("change", change).where(F.col("change").isNotNull()).select(*FACT_KEYS, "change", *counted)


def warehouse_version_changes(spark: SparkSession, source_dir: str, database: str = HISTORY_DATABASE,
                              refreshes: Iterable[Iterable[str]] = REFRESHES) -> DataFrame:
    """Refresh the warehouse over several choices of regions, keep the last two versions, and return how their facts differ."""
    history = WarehouseHistory(spark, database)
    zips, lines = zips_for(spark, source_dir), read_weather_log(spark, source_dir)
    for regions in refreshes:
        history.refresh(read_accident_reports(spark, source_dir, regions), zips, lines)
    while len(history.versions) > 2:
        history.forget_oldest()
    old, new = history.versions
    return fact_changes(history.facts(old), history.facts(new))
