"""Alerts about devices that have stopped reporting, raised while deliveries arrive.

The clock of the watch is the latest arrival of any delivery, so that a device
falls silent as others go on reporting; it need not report again itself.  What
is known of each device is kept in versions: micro-batch n adds its messages to
version n - 1 and writes version n, with the alerts that it raised or closed.  A
retried batch replaces its own version, so a restart neither loses an alert nor
repeats one.  Late messages count like any other.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gatehouse.operators.devices import device_messages
from gatehouse.options import LoadOptions
from gatehouse.schemas import DELIVERIES
from gatehouse.sources.envelopes import parse_deliveries, sensor_message_rows
from gatehouse.sources.tables import partition_values

DEVICES = "deviceID string, sensorName string, last_message timestamp_ntz, messages bigint, silent boolean"
CLOCK = "latest timestamp_ntz"


def _version(spark: SparkSession, folder: str, before: int | None = None) -> str | None:
    versions = [int(v) for v in partition_values(spark, folder, "version")]
    versions = [v for v in versions if before is None or v < before]
    return f"{folder}/version={max(versions)}" if versions else None


def merged_devices(known: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per device: its newest message's time and name, the first in text order of several, and its number of messages."""
    rows = known.select("deviceID", "sensorName", "last_message", "messages", "silent").unionByName(
        messages.select("deviceID", "sensorName", F.col("messageDate").alias("last_message"), F.lit(1).cast("long").alias("messages"),
                        F.lit(None).cast("boolean").alias("silent")))
    times = rows.groupBy("deviceID", "last_message").agg(
        F.min("sensorName").alias("sensorName"), F.sum("messages").alias("messages"), F.max("silent").alias("silent"))
    return times.groupBy("deviceID").agg(
        F.max_by("sensorName", "last_message").alias("sensorName"), F.max("last_message").alias("last_message"),
        F.sum("messages").alias("messages"), F.coalesce(F.max("silent"), F.lit(False)).alias("was_silent"))


def silence_watch(
    spark: SparkSession,
    source_dir: str,
    watch_dir: str,
    checkpoint: str,
    *,
    max_silence: timedelta = timedelta(hours=24),
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    options: LoadOptions = LoadOptions(),
) -> StreamingQuery:
    """Start watching the deliveries that land in `source_dir`; `watch_dir` belongs to this stream's checkpoint."""
    reader = spark.readStream.schema(DELIVERIES)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def watch(batch: DataFrame, batch_id: int) -> None:
        last, now = _version(spark, watch_dir, before=batch_id), f"{watch_dir}/version={batch_id}"
        clock = batch.select(F.max("received_at").alias("latest"))
        known = spark.createDataFrame([], DEVICES)
        if last:
            clock = clock.unionByName(spark.read.schema(CLOCK).parquet(f"{last}/clock")).select(F.max("latest").alias("latest"))
            known = spark.read.schema(DEVICES).parquet(f"{last}/devices")
        clock.write.mode("overwrite").parquet(f"{now}/clock")
        latest = F.lit(spark.read.schema(CLOCK).parquet(f"{now}/clock").first().latest).cast("timestamp_ntz")

        messages = device_messages(sensor_message_rows(parse_deliveries(batch, options)), options.network)
        silent = F.coalesce(F.col("last_message") < latest - F.lit(max_silence), F.lit(False))
        devices = merged_devices(known, messages).withColumn("silent", silent)
        devices.write.mode("overwrite").parquet(f"{now}/devices")
        changed = spark.read.parquet(f"{now}/devices").where("silent != was_silent")
        changed.select("deviceID", "sensorName", "last_message", F.when(F.col("silent"), "raised").otherwise("closed").alias("event"),
                       latest.alias("at")).write.mode("overwrite").parquet(f"{now}/events")

    writer = reader.parquet(source_dir).writeStream.foreachBatch(watch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def open_alerts(spark: SparkSession, watch_dir: str) -> DataFrame:
    """The devices that are silent now."""
    last = _version(spark, watch_dir)
    devices = spark.read.schema(DEVICES).parquet(f"{last}/devices") if last else spark.createDataFrame([], DEVICES)
    return devices.where("silent").select("deviceID", "sensorName", "last_message", "messages")


def alert_events(spark: SparkSession, watch_dir: str) -> DataFrame:
    """Every alert as it was raised and closed: deviceID, sensorName, last_message, event, at."""
    versions = sorted(map(int, partition_values(spark, watch_dir, "version")))
    return spark.read.parquet(*[f"{watch_dir}/version={v}/events" for v in versions])
