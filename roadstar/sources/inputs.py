"""Readers for the three raw inputs.

Every reader declares its schema, so nothing is guessed from the data (CSV
inference is available as an option and is cast back to the declared types). Region
selection is a filter on the `region` column, which Spark pushes down into the
Parquet scan, or a choice of files for the per-region CSV layout.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadstar import REGIONS
from roadstar.functions.timecols import cut_to_second
from roadstar.schemas import (
    ACCIDENT_COLUMNS,
    ACCIDENT_CSV_HEADER,
    ACCIDENT_FIELDS,
    ACCIDENT_REPORT_SCHEMA,
    WEATHER_LOG_SCHEMA,
    ZIP_COLUMNS,
    ZIP_CSV_HEADER,
    ZIP_PLACES_SCHEMA,
)

ACCIDENT_TABLE = "accident_reports"
ZIP_TABLE = "zip_places"
WEATHER_TABLE = "weather_log"

#: Quoted fields may hold quotes (doubled), commas and line breaks. An empty field is null; a quoted empty one is
#: empty text, which Spark can only tell apart through a mark of its own.
EMPTY_TEXT = "\u0001empty\u0001"
CSV_OPTIONS = {"header": True, "multiLine": True, "escape": '"', "emptyValue": EMPTY_TEXT,
               "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]"}


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def _check_regions(regions: Iterable[str]) -> list[str]:
    chosen = list(regions)
    unknown = [r for r in chosen if r not in REGIONS]
    if unknown:
        raise ValueError(f"unknown regions {unknown}; choose from {list(REGIONS)}")
    return chosen


def read_accident_reports(spark: SparkSession, source_dir: str,
                          regions: Iterable[str] = REGIONS) -> DataFrame:
    """Every accident report of the chosen regions, copies and repeats kept.

    Start and end times are cut to whole seconds; all other values are unchanged.
    """
    chosen = _check_regions(regions)
    df = spark.read.schema(ACCIDENT_REPORT_SCHEMA).parquet(table_path(source_dir, ACCIDENT_TABLE))
    df = df.where(F.col("region").isin(chosen))
    return df.withColumns({
        "start_time": cut_to_second(F.col("start_time")),
        "end_time": cut_to_second(F.col("end_time")),
    })


def read_zip_places(spark: SparkSession, source_dir: str,
                    regions: Iterable[str] = REGIONS) -> DataFrame:
    """Every gazetteer row of the chosen regions, all columns as text."""
    chosen = _check_regions(regions)
    df = spark.read.schema(ZIP_PLACES_SCHEMA).parquet(table_path(source_dir, ZIP_TABLE))
    return df.where(F.col("region").isin(chosen))


def read_weather_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """The weather log as lines of text, one row per line, repeats kept."""
    return spark.read.schema(WEATHER_LOG_SCHEMA).parquet(table_path(source_dir, WEATHER_TABLE))


def read_accident_csv(spark: SparkSession, paths_by_region: Mapping[str, str],
                      infer_schema: bool = False) -> DataFrame:
    """Accident reports from per-region CSV files with a header row.

    By default the declared schema is applied by position, so header spellings
    do not matter and nothing is guessed. With `infer_schema=True` Spark infers
    types per file (an extra pass over the data) and the columns are then cast
    to the declared types by position, so both ways give the same schema. Each
    row is tagged with the region of its file.
    """
    csv_schema = T.StructType([
        T.StructField(header, dtype, True)
        for header, (_, dtype) in zip(ACCIDENT_CSV_HEADER, ACCIDENT_FIELDS)
    ])
    frames = []
    for region in _check_regions(paths_by_region):
        reader = spark.read.options(**CSV_OPTIONS)
        if infer_schema:
            raw = reader.option("inferSchema", True).option("preferDate", False) \
                .csv(paths_by_region[region])
            raw = raw.select(*[F.col(f"`{c}`").cast(dtype).alias(name)
                               for c, (name, dtype) in zip(raw.columns, ACCIDENT_FIELDS)])
        else:
            raw = reader.schema(csv_schema).option("enforceSchema", True).csv(paths_by_region[region]) \
                .toDF(*ACCIDENT_COLUMNS)
        frames.append(_restore_empty_text(raw).withColumn("region", F.lit(region)))
    return _union_or_empty(spark, frames, ACCIDENT_REPORT_SCHEMA).withColumns({
        "start_time": cut_to_second(F.col("start_time")),
        "end_time": cut_to_second(F.col("end_time")),
    })


def read_zip_csv(spark: SparkSession, paths_by_region: Mapping[str, str]) -> DataFrame:
    """Gazetteer rows from per-region CSV files, read by header name as text."""
    frames = []
    for region in _check_regions(paths_by_region):
        raw = _restore_empty_text(spark.read.options(**CSV_OPTIONS).csv(paths_by_region[region]))
        by_lower = {c.lower(): c for c in raw.columns}
        cols = [
            (F.col(f"`{by_lower[h.lower()]}`") if h.lower() in by_lower else F.lit(None))
            .cast("string").alias(name)
            for h, name in zip(ZIP_CSV_HEADER, ZIP_COLUMNS)
        ]
        frames.append(raw.select(*cols, F.lit(region).alias("region")))
    return _union_or_empty(spark, frames, ZIP_PLACES_SCHEMA)


def read_log_text(spark: SparkSession, path: str) -> DataFrame:
    """A text log file as one row per line in column `value`."""
    return spark.read.text(path)


def read_raw_files(spark: SparkSession, folder: str,
                   regions: Iterable[str] = REGIONS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(accident reports, gazetteer, log lines) from raw files.

    `folder` holds accidents_<region>.csv and zips_<region>.csv for every
    region, and weather.txt; each may be a folder of files. The gazetteer is
    always read whole. A file with line breaks inside fields cannot be split
    among tasks, so large regions should come as many files.
    """
    base = folder.rstrip("/")
    return (read_accident_csv(spark, {r: f"{base}/accidents_{r}.csv" for r in regions}),
            read_zip_csv(spark, {r: f"{base}/zips_{r}.csv" for r in REGIONS}),
            read_log_text(spark, f"{base}/weather.txt"))


def _restore_empty_text(df: DataFrame) -> DataFrame:
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.replace(EMPTY_TEXT, "", subset=texts) if texts else df


def _union_or_empty(spark: SparkSession, frames: list[DataFrame], schema: T.StructType) -> DataFrame:
    if not frames:
        return spark.createDataFrame([], schema)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
