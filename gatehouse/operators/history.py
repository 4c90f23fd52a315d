"""Long-term views over the stored readings: air-quality repair, hourly figures,
occupancy periods and conditions in occupied zones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.columns import EPOCH, epoch_seconds, parse_double
from gatehouse.operators.joins import patch_overlay, small_side
from gatehouse.operators.sequences import saved, with_last, with_total
from gatehouse.options import BROADCAST_ROWS
from gatehouse.schemas import READING_KEY

MESSAGE = ["dataMessageGUID", "sensorID", "messageDate"]

# Labels of a particulate message; the head label exists in two spellings.
PARTICULATES = {"head": ["?g/m^3", "µg/m^3"], "pm1": ["PM1"], "pm25": ["PM2.5"], "pm10": ["PM10"]}

MOTION = "MotionDetect"


def repaired_air_quality(readings: DataFrame, plot_labels: DataFrame) -> DataFrame:
    """`readings` with the values of unrepaired air-quality messages moved to where they belong.

    An unrepaired message has one reading for each particulate label, with
    blank values in PM10 alone: its values were stored one place off, and the
    head should read 0.  Such messages are found by counts per message; only
    their readings are looked at again and laid over the table.
    """
    role = F.lit(None).cast("string")
    for name, labels in PARTICULATES.items():
        role = F.when(F.col("plotLabel").isin(labels), F.lit(name)).otherwise(role)
    labels = small_side(plot_labels.select("plotLabelID", role.alias("role")), BROADCAST_ROWS)
    rows = readings.join(labels, "plotLabelID", "left")
    raw_blank, data_blank = F.trim("rawData") == "", F.trim("dataValue") == ""
    fits = F.when(F.col("role") == "pm10", raw_blank & data_blank).otherwise(~raw_blank & ~data_blank)
    counts = rows.groupBy(*MESSAGE).agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if((F.col("role") == r) & fits).alias(r) for r in PARTICULATES])
    unrepaired = counts.where("n = 4 and head = 1 and pm1 = 1 and pm25 = 1 and pm10 = 1").select(*MESSAGE)
    old = rows.join(unrepaired, MESSAGE, "left_semi")
    value = lambda r, c: F.max(F.when(F.col("role") == r, F.col(c)))
    moved = old.groupBy(*MESSAGE).agg(*[value(r, c).alias(f"{r}_{c}") for r in ("head", "pm1", "pm25") for c in ("rawData", "dataValue")])

    def place(column: str, pm1: str, pm25: str, pm10: str) -> Column:
        return (F.when(F.col("role") == "head", F.lit("0")).when(F.col("role") == "pm1", F.col(f"{pm1}_{column}"))
                .when(F.col("role") == "pm25", F.col(f"{pm25}_{column}")).otherwise(F.col(f"{pm10}_{column}")).alias(column))

    patch = old.select(*READING_KEY, *[c for c in MESSAGE if c not in READING_KEY], "role").join(moved, MESSAGE).select(
        *READING_KEY, place("rawData", "pm25", "head", "pm1"), place("dataValue", "head", "pm1", "pm25"))
    patch = small_side(saved(patch, "air-quality-patch"), BROADCAST_ROWS)
    return patch_overlay(patch, readings, READING_KEY, how="left").select(*readings.columns)


def named_numbers(readings: DataFrame, sensors: DataFrame, data_types: DataFrame, plot_labels: DataFrame) -> DataFrame:
    """Readings whose sensor, data type and label are known and whose plotValue is a number, with names and `number`."""
    out = readings.withColumn("number", parse_double(F.col("plotValue"))).where(F.col("number").isNotNull())
    for table, key, name in ((sensors, "sensorID", "sensorName"), (data_types, "dataTypeID", "dataType"),
                             (plot_labels, "plotLabelID", "plotLabel")):
        out = out.join(small_side(table.select(key, name), BROADCAST_ROWS), key)
    return out


def hourly_rollup(numbers: DataFrame) -> DataFrame:
    """Count, least, mean and greatest number per sensor, clock hour, data type and label."""
    at = epoch_seconds(F.col("messageDate"))
    hour = F.timestamp_add("SECOND", at - F.pmod(at, F.lit(3600)), F.lit(EPOCH).cast("timestamp_ntz"))
    return (numbers.groupBy("sensorID", hour.alias("hour"),
                            "dataType", "plotLabel", "sensorName")
            .agg(F.count(F.lit(1)).alias("readings"), F.min("number").alias("min_value"),
                 F.avg("number").alias("mean_value"), F.max("number").alias("max_value"))
            .select("sensorID", "hour", "dataType", "plotLabel", "sensorName", "readings", "min_value", "mean_value", "max_value"))


def occupancy_periods(readings: DataFrame, data_types: DataFrame, max_gap_seconds: int = 1800) -> DataFrame:
    """Runs of motion reports of each motion sensor with no report without motion, and no longer pause, between them.

    Readings are first reduced to one report per sensor and second, so a
    sensor's history is bounded by the clock, however often it was loaded, and
    then taken in spans of time, so that no task orders a whole history.
    """
    motion_types = small_side(data_types.where(F.col("dataType") == MOTION).select("dataTypeID"), BROADCAST_ROWS)
    value = F.trim("plotValue")
    reports = saved(readings.where(value.isin("0", "1")).join(motion_types, "dataTypeID", "left_semi")
                    .groupBy("sensorID", "messageDate").agg((F.max(F.when(value == "1", 1).otherwise(0)) == 1).alias("motion")), "motion-reports")
    rows = saved(with_last(reports, ["sensorID"], ["messageDate"], F.struct("messageDate", "motion"), "before"), "motion-reports")
    pause = F.timestamp_diff("SECOND", F.col("before.messageDate"), F.col("messageDate"))
    joins = F.coalesce(F.col("before.motion") & (pause <= max_gap_seconds), F.lit(False))
    return (with_total(rows, ["sensorID"], ["messageDate"], (F.col("motion") & ~joins).cast("int"), "period").where("motion")
            .groupBy("sensorID", "period")
            .agg(F.min("messageDate").alias("started"), F.max("messageDate").alias("ended"), F.count(F.lit(1)).alias("reports"))
            .drop("period"))


def zone(sensor_name: Column) -> Column:
    """The zone in a sensor's name, its second part, in upper case; null if it has none."""
    return F.nullif(F.upper(F.trim(F.get(F.split(sensor_name, " - ", -1), F.lit(1)))), F.lit(""))


def occupied_zone_conditions(numbers: DataFrame, within_seconds: int = 600) -> DataFrame:
    """Counts and means per zone, data type and label, while the zone is occupied and while it is vacant.

    A zone is occupied for `within_seconds` from each motion.  Time is cut into
    slots of that length, and of each zone's motions in a slot only the first
    and the last matter: a reading is in an occupied zone if its own slot's
    first motion is not later, or the last one of the slot before is near
    enough.  So every reading joins at most two rows.
    """
    rows = (numbers.withColumn("zone", zone(F.col("sensorName"))).where(F.col("zone").isNotNull())
            .withColumn("at", epoch_seconds(F.col("messageDate"))).withColumn("slot", F.floor(F.col("at") / within_seconds)))
    motions = (rows.where((F.col("dataType") == MOTION) & (F.trim("plotValue") == "1"))
               .groupBy("zone", "slot").agg(F.min("at").alias("first_motion"), F.max("at").alias("last_motion")))
    motions = small_side(motions, BROADCAST_ROWS)
    own = motions.select("zone", "slot", "first_motion")
    before = motions.select("zone", (F.col("slot") + 1).alias("slot"), "last_motion")
    occupied = F.coalesce(F.col("first_motion") <= F.col("at"), F.lit(False)) | F.coalesce(
        F.col("last_motion") >= F.col("at") - within_seconds, F.lit(False))
    judged = (rows.where(F.col("dataType") != MOTION).join(own, ["zone", "slot"], "left").join(before, ["zone", "slot"], "left")
              .withColumn("occupied", occupied))
    return judged.groupBy("zone", "dataType", "plotLabel").agg(
        F.count_if("occupied").alias("readings_occupied"), F.count_if(~F.col("occupied")).alias("readings_vacant"),
        F.avg(F.when(F.col("occupied"), F.col("number"))).alias("mean_occupied"),
        F.avg(F.when(~F.col("occupied"), F.col("number"))).alias("mean_vacant"))
