"""The stored warehouse: four dimensions and f_facts as ORC tables in a database.

Every run writes its tables to folders of its own and checks ids there
(positive, non-null, unique). Only when every table passes does it publish them,
by one small record, written last, that names the folders. Readers follow the
newest record of each table. So runs that overlap never touch each other's
files, a run that stops or fails its checks leaves the warehouse as it was, and
a result that is still being read keeps its files. Folders that no record's
newest row names can be removed by the storage's own expiry rules once nobody
reads them.

Ids are hashes of natural keys, so a rerun writes the same rows with the same
ids.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadstar import REGIONS
from roadstar.plans.accidents import dedup_accidents, dedup_zips, make_parts, parts_for, project_accidents, zips_for
from roadstar.plans.star import (
    FACT_COLUMNS,
    matched_facts,
    place_dimension,
    stored_facts,
    sun_dimension,
    surviving_parts,
    time_dimension,
)
from roadstar.plans.weather import classify_lines, weather_dimension
from roadstar.schemas import ACCIDENT_REPORT_SCHEMA, COMPACT_DDL, WAREHOUSE_DDL, WAREHOUSE_TABLES
from roadstar.sources.inputs import read_accident_reports, read_raw_files, read_weather_log

DEFAULT_DATABASE = "roadstar_warehouse"
SESSION_DATABASE = "roadstar_session"  # its dimensions cover few regions, so they stay apart from the warehouse
REJECTS_TABLE = "weather_rejects"
REJECTS_DDL = "value STRING, reason STRING"
ACCIDENT_STATE_TABLE = "accident_state"
TABLES_DDL = {
    **WAREHOUSE_DDL,
    **COMPACT_DDL,
    REJECTS_TABLE: REJECTS_DDL,
    ACCIDENT_STATE_TABLE: ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in ACCIDENT_REPORT_SCHEMA.fields),
}
PUBLISHED = "_published"
PUBLISHED_DDL = "published_at DOUBLE, run STRING, table_name STRING, folder STRING"


class SurrogateKeyError(RuntimeError):
    """Raised when a table's ids are not positive, non-null and unique."""


def _schema(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)


def reset_warehouse(spark: SparkSession, database: str = DEFAULT_DATABASE) -> list[str]:
    """Forget the five warehouse tables if present; returns the databases listed.

    A refresh does not need this (it replaces every table), but a user who
    wants an empty warehouse before loading can call it. Folders stay.
    """
    databases = [d.name for d in spark.catalog.listDatabases()]
    if database in databases:
        for table in WAREHOUSE_TABLES:
            spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{table}`")
        publish(spark, database, {table: None for table in WAREHOUSE_TABLES})
    return databases


def database_folder(spark: SparkSession, database: str) -> str:
    """The folder of a database, which is created if it is missing."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    return spark.catalog.getDatabase(database).locationUri.rstrip("/")


def table_location(spark: SparkSession, database: str, table: str) -> str:
    """The folder of a warehouse table: `<table>` inside the database's folder."""
    return spark.catalog.getDatabase(database).locationUri.rstrip("/") + "/" + table


def ensure_table(spark: SparkSession, database: str, table: str, ddl: str,
                 partition_by: str | None = None) -> str:
    """Create `database.table` as an ORC table with the declared columns.

    Tables live at a fixed folder inside the database's folder and are
    declared with that location, so a later session, whose catalog may not
    remember them, attaches to the same folder instead of failing on it. An
    existing table with other columns is declared anew; one with the declared
    columns is kept. Writers then replace or extend its content.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    name = f"`{database}`.`{table}`"
    if spark.catalog.tableExists(f"`{database}`.`{table}`"):
        if spark.table(name).schema == _schema(ddl):
            return name
        spark.sql(f"DROP TABLE {name}")
    partitioning = f" PARTITIONED BY ({partition_by})" if partition_by else ""
    location = table_location(spark, database, table).replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({ddl}) USING ORC{partitioning} LOCATION '{location}'")
    if partition_by:
        _recover_partitions(spark, name)
    return name


def _recover_partitions(spark: SparkSession, name: str) -> None:
    """Register partitions an earlier session left in the table's folder; a new folder has none."""
    try:
        spark.catalog.recoverPartitions(name)
    except Exception as err:
        if "FileNotFoundException" not in str(err) and "does not exist" not in str(err):
            raise


def overwrite_table(df: DataFrame, database: str, table: str, ddl: str) -> str:
    """Replace the content of a declared table with `df`, matching columns by name and casting."""
    name = ensure_table(df.sparkSession, database, table, ddl)
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in _schema(ddl).fields]
    df.select(*cols).write.insertInto(name, overwrite=True)
    return name


def overwrite_partition(df: DataFrame, database: str, table: str, ddl: str, partition_by: str, value: int) -> str:
    """Replace the one partition of `table` where `partition_by` is `value`; `ddl` declares the other columns."""
    name = ensure_table(df.sparkSession, database, table, f"{ddl}, {partition_by} BIGINT", partition_by)
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in _schema(ddl).fields]
    df.sparkSession.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({partition_by} = {int(value)}) SELECT * FROM {{rows}}",
                        rows=df.select(*cols))
    return name


def append_table(df: DataFrame, database: str, table: str, ddl: str) -> str:
    """Append `df` to a declared table, matching columns by name and casting."""
    name = ensure_table(df.sparkSession, database, table, ddl)
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in _schema(ddl).fields]
    df.select(*cols).write.insertInto(name, overwrite=False)
    return name


def id_problems(df: DataFrame) -> DataFrame:
    """One row with rows, distinct_ids and bad_ids (null or not positive) of a table."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count(F.when(F.col("id").isNull() | (F.col("id") <= 0), True)).alias("bad_ids"),
    )


def check_ids(df: DataFrame, table: str) -> None:
    """Fail unless every id of `df` is positive, non-null and unique."""
    r = id_problems(df).first()
    if r["bad_ids"] or r["distinct_ids"] != r["rows"]:
        raise SurrogateKeyError(
            f"{table}: {r['rows']} rows, {r['distinct_ids']} distinct ids, {r['bad_ids']} bad ids")


def new_run(spark: SparkSession, database: str) -> str:
    """A folder for the tables of one run, which no other run writes to."""
    return f"{database_folder(spark, database)}/_runs/{uuid.uuid4().hex}"


def stage(df: DataFrame, run: str, table: str) -> DataFrame:
    """Write `df` as `table` to the run's folder, matching columns by name and casting; returns what was written."""
    schema = _schema(TABLES_DDL[table])
    df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]).write.orc(f"{run}/{table}")
    return df.sparkSession.read.schema(schema).orc(f"{run}/{table}")


def published_records(spark: SparkSession, database: str) -> DataFrame:
    """Which folder each run made current for each table; empty before the first run."""
    try:
        return spark.read.schema(PUBLISHED_DDL).option("recursiveFileLookup", True) \
            .parquet(f"{database_folder(spark, database)}/{PUBLISHED}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], PUBLISHED_DDL)


def published_folders(spark: SparkSession, database: str, version: str | None = None) -> dict[str, str | None]:
    """The folder that the newest record names for each table, or did when the run named `version` had published."""
    records = published_records(spark, database)
    if version is not None:
        last = records.where(F.col("run") == version).select("published_at").first()
        if last is None:
            raise LookupError(f"{database} holds no version {version}")
        records = records.where(F.struct("published_at", "run") <= F.struct(F.lit(last.published_at), F.lit(version)))
    newest = records.groupBy("table_name").agg(F.max_by(F.struct("folder"), F.struct("published_at", "run")).alias("at"))
    return {r.table_name: r["at"].folder for r in newest.collect()}


def publish(spark: SparkSession, database: str, folders: dict[str, str | None], version: str | None = None) -> None:
    """Make the tables' new folders current, all at once: the record is one file, and appears whole or not at all."""
    now, run = time.time(), version or uuid.uuid4().hex
    spark.createDataFrame([(now, run, table, folder) for table, folder in folders.items()], PUBLISHED_DDL) \
        .coalesce(1).write.parquet(f"{database_folder(spark, database)}/{PUBLISHED}/{run}")
    # The catalog's tables are for users of SQL; the jobs follow the record.
    for table, folder in folders.items():
        if folder:
            name, location = f"`{database}`.`{table}`", folder.replace("'", "\\'")
            spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({TABLES_DDL[table]}) USING ORC LOCATION '{location}'")
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            spark.catalog.refreshTable(name)


def promote(spark: SparkSession, database: str, run: str, tables: Iterable[str],
            kept: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """Check ids on every table of the run, then publish them; returns the tables as the run wrote them.

    `kept` names folders of earlier runs that the new tables point to and that
    must stay current with them.
    """
    written = {table: spark.read.schema(TABLES_DDL[table]).orc(f"{run}/{table}") for table in tables}
    for table, df in written.items():
        if "id" in df.columns and dict(df.dtypes)["id"] in ("int", "bigint"):
            check_ids(df, table)
    publish(spark, database, (kept or {}) | {table: f"{run}/{table}" for table in written}, run.rsplit("/", 1)[1])
    return written


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) of stored tables, as one union of counts."""
    frames = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
              for t, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def in_parallel(tasks: dict[str, Callable[[], DataFrame]]) -> dict[str, DataFrame]:
    """Run independent table writes as concurrent Spark jobs; re-raise the first failure."""
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Log lines that cannot be parsed, with the reason."""
    return classify_lines(lines).where(F.col("reason").isNotNull()).select("value", "reason")


def stage_warehouse(projected: DataFrame, zips: DataFrame, lines: DataFrame, run: str,
                    grain: str, include_facts: bool = True) -> list[str]:
    """Stage the four dimensions and the rejected log lines, then the facts computed against the staged dimensions.

    The dimensions do not depend on each other, so they are written as
    concurrent jobs. Facts read the staged weather and place tables back from
    storage, so the log is parsed once for them and every fact id is one the
    stored dimensions hold.
    """
    parts = make_parts(projected, grain)
    staged = in_parallel({
        "w_weather": lambda: stage(weather_dimension(lines), run, "w_weather"),
        "w_place": lambda: stage(place_dimension(projected, zips), run, "w_place"),
        "w_time": lambda: stage(time_dimension(parts), run, "w_time"),
        "w_sun": lambda: stage(sun_dimension(parts), run, "w_sun"),
        REJECTS_TABLE: lambda: stage(rejected_lines(lines), run, REJECTS_TABLE),
    })
    tables = ["w_place", "w_time", "w_sun", "w_weather", REJECTS_TABLE]
    if include_facts:
        stage(stored_facts(parts, staged["w_weather"], staged["w_place"]), run, "f_facts")
        tables.append("f_facts")
    return tables


def refresh_warehouse(spark: SparkSession, source_dir: str, database: str = DEFAULT_DATABASE,
                      grain: str = "start", regions: Iterable[str] = REGIONS) -> DataFrame:
    """Rebuild the warehouse from the raw inputs in `source_dir`; returns row counts per table."""
    return table_counts(rebuild_tables(spark, source_dir, database, grain, regions))


def refresh_from_files(spark: SparkSession, folder: str, database: str = DEFAULT_DATABASE,
                       grain: str = "start", regions: Iterable[str] = REGIONS) -> DataFrame:
    """Rebuild the warehouse from regional CSV files and a text log; returns row counts per table."""
    reports, zips, lines = read_raw_files(spark, folder, regions)
    return table_counts(rebuild_from(reports, dedup_zips(zips), lines, database, grain))


def rebuild_tables(spark: SparkSession, source_dir: str, database: str, grain: str,
                   regions: Iterable[str] = REGIONS, include_facts: bool = True) -> dict[str, DataFrame]:
    """Rebuild the warehouse from the raw tables in `source_dir`; returns the tables this run stored."""
    return rebuild_from(read_accident_reports(spark, source_dir, regions), zips_for(spark, source_dir),
                        read_weather_log(spark, source_dir), database, grain, include_facts)


def rebuild_from(reports: DataFrame, zips: DataFrame, lines: DataFrame, database: str, grain: str,
                 include_facts: bool = True, run: str | None = None) -> dict[str, DataFrame]:
    """Rebuild the warehouse from raw reports, one gazetteer row per zip code and log lines.

    Rejected weather-log lines are written to the side table weather_rejects
    instead of failing the job. The narrow deduplicated accidents are
    persisted for the duration of the refresh because four tables read them.
    `run` is a folder from `new_run`, for callers that want to know it.
    """
    spark = reports.sparkSession
    projected = project_accidents(dedup_accidents(reports)).persist(StorageLevel.MEMORY_AND_DISK)
    run = run or new_run(spark, database)
    try:
        tables = stage_warehouse(projected, zips, lines, run, grain, include_facts)
    finally:
        projected.unpersist()
    return {t: df for t, df in promote(spark, database, run, tables).items() if t in WAREHOUSE_TABLES}


def read_warehouse_table(spark: SparkSession, database: str, table: str, version: str | None = None) -> DataFrame:
    """A stored warehouse table, as last published or as of an earlier version."""
    folder = published_folders(spark, database, version).get(table)
    if folder is None:
        raise LookupError(f"{database} holds no {table}")
    return spark.read.schema(TABLES_DDL[table]).orc(folder)


def facts_with_natural_keys(spark: SparkSession, database: str, version: str | None = None) -> DataFrame:
    """Stored f_facts translated back to natural values through the stored dimensions, at choice as of an earlier version."""
    folders = published_folders(spark, database, version)

    def t(name):
        return spark.read.schema(TABLES_DDL[name]).orc(folders[name])
    f = t("f_facts")
    place = t("w_place").select(F.col("id").alias("place_id"), "street", "zipcode")
    sun = t("w_sun").select(F.col("id").alias("sun_id"), "sunrise_sunset", "civil_twilight")
    wx = t("w_weather").select(F.col("id").alias("weather_id"), "airport", F.col("time").alias("weather_time"),
                               "temperature", "humidity", "weather_condition")
    joined = f.join(place, "place_id").join(wx, "weather_id").join(sun, "sun_id")  # the small table last: rows are shuffled without it
    return joined.select(
        F.timestamp_add("SECOND", F.col("time_id"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
        .alias("time"),
        "zipcode", "street", "sunrise_sunset", "civil_twilight", "airport", "weather_time", "temperature",
        "humidity", "weather_condition", "is_intersection", "is_traffic_signal",
        F.col("accidents_per_three_hour").cast("long").alias("accidents"),
        F.col("sum_severity").cast("long").alias("sum_severity"),
        F.col("sum_distance").alias("sum_distance"),
        F.col("sum_parts_accidents").alias("sum_weight"),
    ).select(*FACT_COLUMNS)


# Checks over a stored warehouse --------------------------------------------

def surrogate_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per stored table: rows, distinct ids and bad ids."""
    frames = [id_problems(tables[t]).select(F.lit(t).alias("table_name"), "*") for t in WAREHOUSE_TABLES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def fact_integrity_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per fact key column: fact rows and how many do not resolve in their dimension.

    Each key column is left-joined to its dimension's ids with a marker; one
    aggregate then counts the rows whose marker is missing (null keys never
    resolve).
    """
    keys = (("time_id", "w_time"), ("place_id", "w_place"), ("sun_id", "w_sun"), ("weather_id", "w_weather"))
    marked = tables["f_facts"].select(*[k for k, _ in keys])
    for col, dim in keys:
        ids = tables[dim].select(F.col("id").alias(col)).distinct() \
            .withColumn(f"_ok_{col}", F.lit(True))
        marked = marked.join(ids, col, "left")
    counts = marked.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        *[F.count(F.when(F.col(f"_ok_{col}").isNull(), True)).alias(f"_u_{col}") for col, _ in keys])
    per_key = F.explode(F.array(*[
        F.struct(F.lit(col).alias("key_column"), F.col(f"_u_{col}").alias("unresolved")) for col, _ in keys]))
    return counts.select("fact_rows", per_key.alias("k")) \
        .select("k.key_column", "fact_rows", "k.unresolved")


# Jobs over a source folder -------------------------------------------------

def _load(spark: SparkSession, database: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    run = new_run(spark, database)
    for table, df in tables.items():
        stage(df, run, table)
    return promote(spark, database, run, tables)


def weather_dimension_load(spark: SparkSession, source_dir: str,
                           database: str = DEFAULT_DATABASE) -> DataFrame:
    """Store the weather dimension in w_weather (rejected lines to weather_rejects); returns w_weather."""
    lines = read_weather_log(spark, source_dir)
    return _load(spark, database, {"w_weather": weather_dimension(lines), REJECTS_TABLE: rejected_lines(lines)})["w_weather"]


def place_dimension_load(spark: SparkSession, source_dir: str, database: str = DEFAULT_DATABASE,
                         regions: Iterable[str] = REGIONS) -> DataFrame:
    """Store the place dimension in w_place; returns w_place."""
    projected = project_accidents(dedup_accidents(read_accident_reports(spark, source_dir, regions)))
    return _load(spark, database, {"w_place": place_dimension(projected, zips_for(spark, source_dir))})["w_place"]


def time_dimension_load(spark: SparkSession, source_dir: str, database: str = DEFAULT_DATABASE,
                        regions: Iterable[str] = REGIONS) -> DataFrame:
    """Store the start-grain time dimension in w_time; returns w_time."""
    projected = project_accidents(dedup_accidents(read_accident_reports(spark, source_dir, regions)))
    return _load(spark, database, {"w_time": time_dimension(make_parts(projected, "start"))})["w_time"]


def sun_dimension_load(spark: SparkSession, source_dir: str, database: str = DEFAULT_DATABASE,
                       regions: Iterable[str] = REGIONS, grain: str = "start") -> DataFrame:
    """Store the daylight dimension in w_sun; returns w_sun."""
    projected = project_accidents(dedup_accidents(read_accident_reports(spark, source_dir, regions)))
    return _load(spark, database, {"w_sun": sun_dimension(make_parts(projected, grain))})["w_sun"]


def fact_table_load(spark: SparkSession, source_dir: str, database: str = DEFAULT_DATABASE,
                    regions: Iterable[str] = REGIONS) -> DataFrame:
    """Refresh the start-grain warehouse (facts with the dimensions they point to); returns f_facts."""
    return rebuild_tables(spark, source_dir, database, "start", regions)["f_facts"]


def warehouse_refresh_start(spark: SparkSession, source_dir: str, database: str = DEFAULT_DATABASE,
                            regions: Iterable[str] = REGIONS) -> DataFrame:
    """Full refresh at start grain; returns the row count of each stored table."""
    return refresh_warehouse(spark, source_dir, database, "start", regions)


def warehouse_refresh_slots(spark: SparkSession, source_dir: str, database: str = DEFAULT_DATABASE,
                            regions: Iterable[str] = REGIONS) -> DataFrame:
    """Full refresh at 3-hour slot grain; returns the row count of each stored table."""
    return refresh_warehouse(spark, source_dir, database, "slots", regions)


def hotspot_session(spark: SparkSession, source_dir: str, database: str = SESSION_DATABASE,
                    regions: Iterable[str] = ("Mountain",), threshold: int = 3) -> DataFrame:
    """Interactive session: store the four slot-grain dimensions and return the hotspot cells.

    The hotspots are computed against the stored weather and place tables,
    which the session has just written.
    """
    stored = rebuild_tables(spark, source_dir, database, "slots", regions, include_facts=False)
    parts = parts_for(spark, source_dir, "slots", regions)
    facts = matched_facts(surviving_parts(parts, stored["w_place"]), stored["w_weather"], parts)
    return facts.where(F.col("accidents") > F.lit(threshold)).select(*FACT_COLUMNS)


def stored_table_roundtrip(spark: SparkSession, source_dir: str,
                           database: str = DEFAULT_DATABASE) -> DataFrame:
    """Write the weather dimension to w_weather with declared types and read it back."""
    dim = weather_dimension(read_weather_log(spark, source_dir))
    return _load(spark, database, {"w_weather": dim})["w_weather"]


def surrogate_key_check(spark: SparkSession, source_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Refresh the warehouse, then report rows, distinct ids and bad ids per stored table."""
    return surrogate_key_report(rebuild_tables(spark, source_dir, database, "start"))


def fact_integrity_check(spark: SparkSession, source_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Refresh the warehouse, then count fact ids that do not resolve in each dimension."""
    return fact_integrity_report(rebuild_tables(spark, source_dir, database, "start"))
