"""Streams fed in several batches, with a restart between them, against batch answers."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from table_checks import duck_query, rows_of
from roadstar.plans import accidents, duckdb_sql, star_jobs, weather
from roadstar.sources.inputs import read_accident_reports, read_weather_log
from roadstar.streaming import jobs

REGION_ORDER = ["Pacific", "Mountain", "Eastern", "Central"]


@pytest.fixture(scope="module")
def staged_input(spark, scratch, sf001):
    """A source folder whose tables are folders of files, filled in two steps."""
    folder = f"{scratch}/stream_src"
    os.makedirs(f"{folder}/accident_reports.parquet", exist_ok=True)
    os.makedirs(f"{folder}/weather_log.parquet", exist_ok=True)
    reports = read_accident_reports(spark, sf001)
    lines = read_weather_log(spark, sf001).toArrow()
    pq.write_table(spark.read.parquet(f"{sf001}/zip_places.parquet").toArrow(), f"{folder}/zip_places.parquet")

    def add(step):
        for region in REGION_ORDER[2 * step: 2 * step + 2]:
            shard = reports.where(F.col("region") == region).toArrow()
            pq.write_table(shard, f"{folder}/accident_reports.parquet/{region}.parquet")
        half = lines.num_rows // 2
        part = lines.slice(0, half) if step == 0 else lines.slice(half)
        pq.write_table(part, f"{folder}/weather_log.parquet/part{step}.parquet")
    return folder, add


def test_streams_survive_a_restart(spark, sf001, staged_input):
    folder, add = staged_input
    add(0)
    first = jobs.accident_stream_dedup(spark, folder).count()
    jobs.weather_log_stream_load(spark, folder)
    jobs.streaming_slot_counts(spark, folder)
    jobs.streaming_hotspot_alerts(spark, folder, threshold=1)
    add(1)

    dedup = jobs.accident_stream_dedup(spark, folder)
    ids = [r.id for r in dedup.select("id").collect()]
    assert len(ids) == len(set(ids)) > first
    assert set(ids) == {r.id for r in accidents.accident_dedup(spark, sf001).select("id").collect()}

    loaded = jobs.weather_log_stream_load(spark, folder).toPandas()
    assert rows_of(loaded) == rows_of(weather.weather_dimension_job(spark, sf001).toPandas())

    reports = read_accident_reports(spark, sf001).where(F.col("start_time").isNotNull())
    into_slot = F.pmod(F.hour("start_time"), F.lit(3)) * 3600 + F.minute("start_time") * 60 + F.second("start_time")
    slot = F.timestamp_add("SECOND", -into_slot, F.col("start_time"))
    want = reports.groupBy("airport_code", slot.alias("window_start")) \
        .agg(F.count_distinct("id").alias("accidents"))
    got = jobs.streaming_slot_counts(spark, folder).select("airport_code", "window_start", "accidents")
    assert rows_of(got.toPandas()) == rows_of(want.toPandas())

    alerts = jobs.streaming_hotspot_alerts(spark, folder, threshold=1)
    cells = reports.where(F.col("zipcode").isNotNull() & F.col("street").isNotNull()) \
        .groupBy("zipcode", "street", slot.alias("slot_start")).agg(F.count_distinct("id").alias("accidents")) \
        .where("accidents > 1")
    assert rows_of(alerts.toPandas()) == rows_of(cells.toPandas())
    db = jobs.stream_database(folder)
    assert spark.table(f"`{db}`.`stream_hotspot_alerts`").groupBy("zipcode", "street", "slot_start") \
        .count().where("count > 1").count() == 0


def test_streaming_nearest_weather_equals_batch(spark, sf001):
    got = jobs.streaming_nearest_weather(spark, sf001).toPandas()
    want = star_jobs.nearest_weather_match_start(spark, sf001).toPandas()
    assert rows_of(got) == rows_of(want)


def test_batch_that_stops_after_writing_is_repeated_without_harm(spark, sf001, scratch, monkeypatch):
    folder = f"{scratch}/stopped_src"
    os.makedirs(folder)
    for table in ("accident_reports", "weather_log"):
        pq.write_table(pq.read_table(f"{sf001}/{table}.parquet"), f"{folder}/{table}.parquet")
    whole = jobs._write_batch

    def write_and_stop(*args):
        whole(*args)
        raise RuntimeError("stopped for the test")

    for job in (jobs.streaming_hotspot_alerts, jobs.weather_log_stream_load):
        monkeypatch.setattr(jobs, "_write_batch", write_and_stop)
        with pytest.raises(Exception, match="stopped for the test"):
            job(spark, folder)
        monkeypatch.setattr(jobs, "_write_batch", whole)
    assert rows_of(jobs.streaming_hotspot_alerts(spark, folder).toPandas()) == rows_of(
        duck_query(sf001, duckdb_sql.STREAMING_HOTSPOT_ALERTS_SQL))
    assert rows_of(jobs.weather_log_stream_load(spark, folder).toPandas()) == rows_of(
        weather.weather_dimension_job(spark, sf001).toPandas())
