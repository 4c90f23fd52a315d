"""Device-health views over stored readings: the latest state of each sensor
and the gaps in its reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.operators.joins import lookup_join
from gatehouse.operators.ranking import row_number_in_groups
from gatehouse.options import BROADCAST_ROWS
from gatehouse.schemas import READING_KEY


def latest_sensor_health(status_report: DataFrame, sensors: DataFrame, *, max_broadcast_rows: int = BROADCAST_ROWS,
                         salt_buckets: int = 16) -> DataFrame:
    """Per sensor: its reading count, latest message date and the health values then.

    Input is the reading status report (readingID, dataMessageGUID, sensorID,
    messageDate and the four values).  The latest reading is chosen by
    (messageDate, readingID, dataMessageGUID), so ties resolve the same way on
    every run.  An aggregation with partial results, not a window: a sensor
    sending a tenth of all readings costs one partial row per task.
    """
    order = F.struct("messageDate", *READING_KEY)
    latest = F.max_by(F.struct("messageDate", "batteryLevel", "signalStrength", "voltage", "pendingChange"), order)
    per_sensor = (status_report.where(F.col("sensorID").isNotNull())
                  .groupBy("sensorID")
                  .agg(F.count(F.lit(1)).alias("readings"), latest.alias("l")))
    names = sensors.select("sensorID", "sensorName").dropDuplicates(["sensorID"])
    joined = lookup_join(per_sensor, names, "sensorID", "left", max_broadcast_rows=max_broadcast_rows,
                         salt_buckets=salt_buckets, salt_columns=["sensorID"])
    return joined.select(
        "sensorID", "sensorName", "readings",
        F.col("l.messageDate").alias("last_message_date"), F.col("l.batteryLevel").alias("batteryLevel"),
        F.col("l.signalStrength").alias("signalStrength"), F.col("l.voltage").alias("voltage"),
        F.col("l.pendingChange").alias("pendingChange"))


def reporting_gaps(readings: DataFrame, min_gap_seconds: int = 1800, hot_rows: int = 1_000_000) -> DataFrame:
    """Pauses longer than `min_gap_seconds` between consecutive reports of a sensor.

    Reports are the distinct (sensorID, messageDate) pairs.  Each sensor's
    reports are numbered in time order with the skew-safe row number (a sensor
    sending a third of all reports is numbered across many tasks), then report
    n is paired with report n + 1 by an equi-join on (sensor, n), a key that is
    unique per row.
    """
    reports = (readings.where(F.col("sensorID").isNotNull() & F.col("messageDate").isNotNull())
               .select("sensorID", "messageDate").distinct())
    numbered = row_number_in_groups(reports, [F.col("sensorID")], ["messageDate"], "_n", hot_rows=hot_rows)
    previous = numbered.select("sensorID", (F.col("_n") + 1).alias("_n"), F.col("messageDate").alias("gap_start"))
    gaps = numbered.join(previous, ["sensorID", "_n"], "inner").select(
        "sensorID", "gap_start", F.col("messageDate").alias("gap_end"))
    gaps = gaps.withColumn("gap_seconds", F.timestamp_diff("SECOND", F.col("gap_start"), F.col("gap_end")))
    return gaps.where(F.col("gap_seconds") > F.lit(min_gap_seconds))
