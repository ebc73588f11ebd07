"""Structured Streaming versions of the ingestion jobs.

Every stream reads its input folder as a file stream, keeps its offsets and
operator state in a checkpoint on durable storage (under the session's
checkpoint folder), and writes with an idempotent sink, so a stop and restart
at any point neither loses rows nor writes any twice:

* file sinks keep a commit log and only committed files are read back;
* foreachBatch sinks write what their batch changed as the table partition of
  its batch id, so a replayed batch rewrites the same output. Counts only grow,
  so the largest one stored for a key is the newest.

Late rows are never dropped: the deduplicating and counting operators run
without a watermark, which is what "every row counts however late" requires.
Their state then grows with the number of keys, so the session should use the
RocksDB state store provider on a cluster.

Each job's folders are keyed by a digest of its input folder, so rerunning a
job on the same input resumes it, and a different input starts afresh.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadstar.functions.timecols import SLOT_SECONDS, cut_to_second, epoch_seconds, floor_seconds, from_epoch_seconds
from roadstar.plans.accidents import make_parts, project_accidents
from roadstar.plans.star import MATCH_COLUMNS, nearest_match
from roadstar.plans.warehouse import WAREHOUSE_DDL, ensure_table, overwrite_partition, overwrite_table
from roadstar.plans.weather import classify_lines, observation_key, weather_dimension
from roadstar.schemas import ACCIDENT_REPORT_SCHEMA, OBSERVATION_COLUMNS, WEATHER_LOG_SCHEMA
from roadstar.session import durable_dir
from roadstar.sources.inputs import ACCIDENT_TABLE, WEATHER_TABLE, read_weather_log, table_path


def stream_database(source_dir: str) -> str:
    """The database holding the stream tables of one input folder."""
    return "roadstar_stream_" + _digest(source_dir)


def _digest(source_dir: str) -> str:
    # A path with a scheme is whole already; only a local one depends on the working folder.
    path = source_dir.rstrip("/") if "://" in source_dir else os.path.abspath(source_dir)
    return hashlib.sha1(path.encode()).hexdigest()[:12]


def stream_folders(spark: SparkSession, job: str, source_dir: str) -> tuple[str, str]:
    """(checkpoint, output) folders of a streaming job over `source_dir`."""
    base = durable_dir(spark, f"streams/{job}/{_digest(source_dir)}")
    return base + "/checkpoint", base + "/output"


def read_table_stream(spark: SparkSession, source_dir: str, table: str, schema: T.StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a table stored as a folder of Parquet files (or as one file)."""
    path = table_path(source_dir, table)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(source_dir)
    return reader.parquet(path)


def _cut_times(df: DataFrame) -> DataFrame:
    return df.withColumns({"start_time": cut_to_second(F.col("start_time")),
                           "end_time": cut_to_second(F.col("end_time"))})


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _fresh_table(spark: SparkSession, name: str) -> DataFrame:
    """A stored table read with a fresh file listing.

    Micro-batches write through the stream's own session, so the caller's
    cached listing of a table the stream appends to can be stale.
    """
    spark.catalog.refreshTable(name)
    return spark.table(name)


def _write_batch(df: DataFrame, database: str, table: str, ddl: str, batch_id: int) -> None:
    """Write a micro-batch's rows as the `batch_id` partition of a table, replacing only that partition.

    A replayed batch rewrites its own partition, so output is never doubled.
    """
    overwrite_partition(df, database, table, ddl, "batch_id", batch_id)


def accident_stream_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pass each accident id on once, from the first row of it to arrive; returns all passed rows.

    `dropDuplicates` keeps every id seen in the checkpointed state, so a copy
    or correction arriving weeks later is still dropped, also after a restart.
    """
    checkpoint, output = stream_folders(spark, "accident_dedup", source_dir)
    stream = _cut_times(read_table_stream(spark, source_dir, ACCIDENT_TABLE, ACCIDENT_REPORT_SCHEMA))
    writer = stream.dropDuplicates(["id"]).writeStream.format("parquet").option("path", output)
    _run(writer, checkpoint)
    return spark.read.schema(ACCIDENT_REPORT_SCHEMA).parquet(output)


def _slot_start(ts_col: str) -> F.Column:
    return from_epoch_seconds(floor_seconds(epoch_seconds(F.col(ts_col)), SLOT_SECONDS))


def streaming_slot_counts(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Running count of distinct accidents per station and 3-hour window of start time.

    Distinct (station, window, id) triples are kept in state, then counted per
    (station, window), however late they arrive. Each batch stores the counts
    it changed.
    """
    database = database or stream_database(source_dir)
    checkpoint, _ = stream_folders(spark, "window_counts", source_dir)
    ddl = "airport_code STRING, window_start TIMESTAMP_NTZ, accidents BIGINT"
    table = ensure_table(spark, database, "stream_window_counts", ddl + ", batch_id BIGINT", "batch_id")
    stream = _cut_times(read_table_stream(spark, source_dir, ACCIDENT_TABLE, ACCIDENT_REPORT_SCHEMA)) \
        .where(F.col("start_time").isNotNull()) \
        .withColumn("window_start", _slot_start("start_time"))
    counts = stream.dropDuplicates(["airport_code", "window_start", "id"]) \
        .groupBy("airport_code", "window_start").agg(F.count(F.lit(1)).alias("accidents"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, database, "stream_window_counts", ddl, batch_id)

    _run(counts.writeStream.outputMode("update").foreachBatch(on_batch), checkpoint)
    return _fresh_table(spark, table).groupBy("airport_code", "window_start").agg(F.max("accidents").alias("accidents")) \
        .select("airport_code", "window_start",
                F.timestamp_add("HOUR", F.lit(3), F.col("window_start")).alias("window_end"), "accidents")


def streaming_hotspot_alerts(spark: SparkSession, source_dir: str, database: str | None = None,
                             threshold: int = 3) -> DataFrame:
    """One alert per (zip, street, 3-hour slot) when its distinct accidents first exceed the threshold.

    Each batch stores the changed counts above the threshold, and as alerts
    those of their cells that were not above it in an earlier batch. The result pairs
    each alert with its cell's count over everything streamed.
    """
    database = database or stream_database(source_dir)
    checkpoint, _ = stream_folders(spark, "cell_alerts", source_dir)
    cell = ["zipcode", "street", "slot_start"]
    alert_ddl = "zipcode STRING, street STRING, slot_start TIMESTAMP_NTZ"
    count_ddl = alert_ddl + ", accidents BIGINT"
    alerts = ensure_table(spark, database, "stream_hotspot_alerts", alert_ddl + ", batch_id BIGINT", "batch_id")
    busy = ensure_table(spark, database, "stream_hotspot_counts", count_ddl + ", batch_id BIGINT", "batch_id")
    stream = _cut_times(read_table_stream(spark, source_dir, ACCIDENT_TABLE, ACCIDENT_REPORT_SCHEMA)) \
        .where(F.col("zipcode").isNotNull() & F.col("street").isNotNull() & F.col("start_time").isNotNull()) \
        .withColumn("slot_start", _slot_start("start_time"))
    counts = stream.dropDuplicates(cell + ["id"]).groupBy(*cell).agg(F.count(F.lit(1)).alias("accidents"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.where(F.col("accidents") > threshold), database, "stream_hotspot_counts", count_ddl, batch_id)
        stored = _fresh_table(spark, busy)
        now, before = (stored.where(c).select(*cell) for c in (F.col("batch_id") == batch_id, F.col("batch_id") < batch_id))
        _write_batch(now.join(before, cell, "left_anti"), database, "stream_hotspot_alerts", alert_ddl, batch_id)

    _run(counts.writeStream.outputMode("update").foreachBatch(on_batch), checkpoint)
    newest = _fresh_table(spark, busy).groupBy(*cell).agg(F.max("accidents").alias("accidents"))
    return _fresh_table(spark, alerts).select(*cell).join(newest, cell).select(*cell, "accidents")


def streaming_nearest_weather(spark: SparkSession, source_dir: str,
                              database: str | None = None) -> DataFrame:
    """Match streamed accidents (each id once) to the nearest complete observations at their station.

    The weather dimension is stored before the stream starts; each micro-batch
    of newly kept accidents is matched against it with the batch nearest join
    and written to a folder named after the batch id.
    """
    database = database or stream_database(source_dir)
    checkpoint, _ = stream_folders(spark, "nearest_weather", source_dir)
    match_ddl = ("id STRING, time TIMESTAMP_NTZ, airport STRING, weather_time TIMESTAMP_NTZ, temperature DOUBLE, "
                 "humidity DOUBLE, weather_condition STRING, gap_seconds BIGINT")
    matches = ensure_table(spark, database, "stream_nearest_weather", match_ddl + ", batch_id BIGINT", "batch_id")
    overwrite_table(weather_dimension(read_weather_log(spark, source_dir)), database, "stream_match_weather",
                    WAREHOUSE_DDL["w_weather"])
    weather = _fresh_table(spark, f"`{database}`.`stream_match_weather`")
    stream = _cut_times(read_table_stream(spark, source_dir, ACCIDENT_TABLE, ACCIDENT_REPORT_SCHEMA))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        parts = make_parts(project_accidents(batch), "start")
        found = nearest_match(parts, weather).select(*MATCH_COLUMNS)
        _write_batch(found, database, "stream_nearest_weather", match_ddl, batch_id)

    _run(stream.dropDuplicates(["id"]).writeStream.foreachBatch(on_batch), checkpoint)
    return _fresh_table(spark, matches).select(*MATCH_COLUMNS)


def weather_log_stream_load(spark: SparkSession, source_dir: str,
                            database: str | None = None) -> DataFrame:
    """Stream the weather log into w_weather, each observation once; rejects to weather_rejects_stream.

    The observations seen are kept in the stream's state by all their values,
    so repeats and late copies add nothing, and a batch writes only what is
    new. Rejected lines are a stream of their own over the same log.
    """
    database = database or stream_database(source_dir)
    table = ensure_table(spark, database, "w_weather", WAREHOUSE_DDL["w_weather"] + ", batch_id BIGINT", "batch_id")
    classified = classify_lines(read_table_stream(spark, source_dir, WEATHER_TABLE, WEATHER_LOG_SCHEMA))
    complete = classified.where(
        F.col("reason").isNull() & (F.col("temperature_text") != "~") & (F.col("humidity_text") != "~"))
    # Adding zero makes -0.0 and 0.0 one value.
    readings = {c: F.col(c) + F.lit(0.0) for c in ("temperature", "humidity")}
    fresh = complete.select(*OBSERVATION_COLUMNS).withColumns(readings).dropDuplicates(OBSERVATION_COLUMNS)
    rejected = classified.where(F.col("reason").isNotNull()).select("value", "reason")

    def store(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.withColumn("id", observation_key()), database, "w_weather", WAREHOUSE_DDL["w_weather"], batch_id)

    def store_rejected(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, database, "weather_rejects_stream", "value STRING, reason STRING", batch_id)

    _run(fresh.writeStream.foreachBatch(store), stream_folders(spark, "observations", source_dir)[0])
    _run(rejected.writeStream.foreachBatch(store_rejected), stream_folders(spark, "rejected_lines", source_dir)[0])
    return _fresh_table(spark, table).drop("batch_id")
