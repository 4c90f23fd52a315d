"""Which sensors are active, and how much of the traffic each network, application and sensor makes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.operators.joins import small_side
from gatehouse.options import BROADCAST_ROWS


def daily_active_sensors(readings: DataFrame, sensors: DataFrame, log_size: int = 14) -> DataFrame:
    """The sensors seen on each day of each application, as sketches of at most 2**log_size hashes, to be kept without the readings."""
    known = small_side(sensors.select("sensorID", "applicationID"), BROADCAST_ROWS)
    return (readings.join(known, "sensorID").groupBy("applicationID", F.to_date("messageDate").alias("day"))
            .agg(F.theta_sketch_agg("sensorID", log_size).alias("seen")))


def monthly_activity(days: DataFrame, log_size: int = 14) -> DataFrame:
    """Sensors active in each month, and how many of them were active in the month before, were not, or were only then.

    Counts are exact while two months have at most 2**log_size sensors together, and
    then within a few percent.  A month without any reading has a row if the one before had some.
    """
    months = days.groupBy("applicationID", F.trunc("day", "month").alias("month")).agg(F.theta_union_agg("seen", log_size).alias("seen"))
    last = months.agg(F.max("month").alias("last"))
    none = F.lit(None).cast("binary")
    both = months.select("applicationID", "month", "seen", none.alias("before")).unionByName(
        months.select("applicationID", F.add_months("month", 1).alias("month"), none.alias("seen"), F.col("seen").alias("before")))
    both = (both.groupBy("applicationID", "month").agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("seen", "before")])
            .join(F.broadcast(last), F.col("month") <= F.col("last")))  # one row
    size = lambda sketch: F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("long")
    either = lambda a, b: F.when(F.col(a).isNull(), F.lit(None).cast("binary")).when(F.col(b).isNull(), F.col(a)).otherwise(F.theta_difference(a, b))
    return both.select("applicationID", "month", size(F.col("seen")).alias("active"), size(F.theta_intersection("seen", "before")).alias("returning"),
                       size(either("seen", "before")).alias("new"), size(either("before", "seen")).alias("gone"))


def traffic_subtotals(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Readings and messages by sensor, application, network and in total; `level` tells a subtotal from a missing key.

    Readings are counted by sensor first, so only one row for each sensor takes part in the subtotals.
    """
    by_message = readings.groupBy("sensorID", "dataMessageGUID").agg(F.count(F.lit(1)).alias("readings"))
    by_sensor = by_message.groupBy("sensorID").agg(F.sum("readings").alias("readings"), F.count(F.lit(1)).alias("messages"))
    named = by_sensor.join(sensors.select("sensorID", "applicationID", "networkID"), "sensorID", "left")
    level = F.element_at(F.array(*map(F.lit, ("sensor", "application", "network", "all"))), F.bit_count(F.grouping_id()) + 1)
    return (named.rollup("networkID", "applicationID", "sensorID")
            .agg(level.alias("level"), F.sum("readings").alias("readings"), F.sum("messages").alias("messages"))
            .select("level", "networkID", "applicationID", "sensorID", "readings", "messages"))
