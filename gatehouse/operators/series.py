"""Measured series over time: even grids, the temperature at each CO2 reading, lasting shifts and levels by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.columns import EPOCH, epoch_seconds
from gatehouse.operators.history import zone
from gatehouse.operators.joins import small_side
from gatehouse.operators.sequences import saved, scan_states, with_last
from gatehouse.options import BROADCAST_ROWS

SERIES = ["sensorID", "dataType", "plotLabel"]

# Data types that count or switch, so that nothing lies between two of their values.
STEPPED = ["MotionDetect", "LightDetect", "Count"]

# (data type, plot label) of the readings that are compared.
CO2 = ("PPM", "Instantaneous")
TEMPERATURE = ("TemperatureData", "Celsius")


def _is(kind: tuple[str, str]) -> Column:
    return (F.col("dataType") == kind[0]) & (F.col("plotLabel") == kind[1])


def co2_with_temperature(numbers: DataFrame) -> DataFrame:
    """Each CO2 reading of `numbers` with the temperature last measured in its zone, at the latest at the same time.

    Temperatures of one zone and time are averaged.  A reading without a zone, or before its zone's first temperature, has none.
    """
    rows = numbers.select("readingID", "dataMessageGUID", "messageDate", "number", "dataType", "plotLabel", zone(F.col("sensorName")).alias("zone"))
    none = lambda c, t: F.lit(None).cast(t).alias(c)
    temperatures = (rows.where(_is(TEMPERATURE) & F.col("zone").isNotNull()).groupBy("zone", "messageDate").agg(F.avg("number").alias("temperature"))
                    .select(none("readingID", "string"), none("dataMessageGUID", "string"), "zone", "messageDate", none("co2", "double"), "temperature"))
    co2 = rows.where(_is(CO2)).select("readingID", "dataMessageGUID", "zone", "messageDate", F.col("number").alias("co2"), none("temperature", "double"))
    both = saved(temperatures.unionByName(co2), "co2-temperature")
    # Nulls come first, so a temperature stands before the CO2 readings of the same time.
    placed = with_last(both.where("zone is not null"), ["zone"], ["messageDate", "readingID", "dataMessageGUID"],
                       F.when(F.col("co2").isNull(), F.struct("messageDate", "temperature")), "latest")
    unplaced = both.where("zone is null").withColumn("latest", F.lit(None).cast(placed.schema["latest"].dataType))
    return placed.unionByName(unplaced).where("co2 is not null").select(
        "readingID", "dataMessageGUID", "zone", "messageDate", "co2",
        F.col("latest.messageDate").alias("temperature_at"), F.col("latest.temperature").alias("temperature"))


def reports(numbers: DataFrame) -> DataFrame:
    """One value for each series and time, the mean of the numbers, with their least and greatest."""
    return numbers.groupBy(*SERIES, "messageDate").agg(
        F.avg("number").alias("value"), F.min("number").alias("least"), F.max("number").alias("most"))


def regular_series(numbers: DataFrame, max_gap_seconds: int = 7200, step_seconds: int = 600) -> DataFrame:
    """Each series at every full step of the clock, on straight lines between reports at most `max_gap_seconds` apart.

    Every report fills the grid back to the one before it, so no list of grid times is joined.
    """
    points = saved(reports(numbers.where(~F.col("dataType").isin(STEPPED))).select(*SERIES, "messageDate", "value"), "series-points")
    micros = lambda t: F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), t)
    step = step_seconds * 1_000_000
    number = lambda at: ((at - F.pmod(at, F.lit(step))) / step).cast("long")  # of the grid time at or before
    rows = (with_last(points, SERIES, ["messageDate"], F.struct("messageDate", "value"), "before")
            .withColumn("at", micros(F.col("messageDate"))).withColumn("from", micros(F.col("before.messageDate"))))
    joined = F.coalesce(F.col("at") - F.col("from") <= max_gap_seconds * 1_000_000, F.lit(False))
    first = F.when(joined, number(F.col("from")) + 1).otherwise(number(F.col("at") + step - 1))
    last = number(F.col("at"))
    grid = rows.withColumn("tick", F.explode(F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))))
    tick = F.col("tick") * step
    between = F.col("before.value") + (F.col("value") - F.col("before.value")) * ((tick - F.col("from")) / (F.col("at") - F.col("from")))
    return grid.select(*SERIES, F.timestamp_add("SECOND", F.col("tick") * step_seconds, F.lit(EPOCH).cast("timestamp_ntz")).alias("grid_time"),
                       F.when(tick == F.col("at"), F.col("value")).otherwise(between).alias("value"))


def lasting_shifts(numbers: DataFrame, allowance: float = 0.5, limit: float = 4.77, span_seconds: int = 7 * 86_400) -> DataFrame:
    """When each series' level shifted: detected_at, direction and started_at, by cumulative sums.

    A report's distance from the series' mean, in standard deviations, is added
    to one sum and taken from another, each less `allowance` and never below 0.
    A sum over `limit` is a shift, after which both start again at 0.  Series of equal values have no shifts.
    """
    points = saved(reports(numbers), "series-reports")
    level = points.groupBy(*SERIES).agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("spread"), F.min("least").alias("least"),
                                        F.max("most").alias("most"), F.min("value").alias("low"), F.max("value").alias("high"))
    level = small_side(level.where("least < most and low < high and spread > 0").select(*SERIES, "mean", "spread"), BROADCAST_ROWS)
    report = F.struct(F.col("messageDate").alias("at"), ((F.col("value") - F.col("mean")) / F.col("spread")).alias("z"))
    spans = saved(points.join(level, SERIES).groupBy(*SERIES, F.floor(epoch_seconds(F.col("messageDate")) / span_seconds).alias("span"))
                  .agg(F.array_sort(F.collect_list(report)).alias("reports")), "series-spans")

    state = "struct<up:double,up_since:timestamp_ntz,down:double,down_since:timestamp_ntz>"
    shift = "struct<detected_at:timestamp_ntz,direction:string,started_at:timestamp_ntz>"
    begin = F.struct(F.lit(0.0).alias("up"), F.lit(None).alias("up_since"), F.lit(0.0).alias("down"), F.lit(None).alias("down_since")).cast(state)

    def add(so_far: Column, r: Column) -> Column:
        was, sums = so_far["state"], {}
        for name, change in (("up", r["z"] - allowance), ("down", -r["z"] - allowance)):
            total = was[name] + change
            sums[name] = F.when(total < 1e-9, 0.0).otherwise(total), F.when(was[name] == 0, r["at"]).otherwise(was[f"{name}_since"])
        (up, up_since), (down, down_since) = sums["up"], sums["down"]
        found = F.struct(r["at"].alias("detected_at"), F.when(up > limit, "up").otherwise("down").alias("direction"),
                         F.when(up > limit, up_since).otherwise(down_since).alias("started_at")).cast(shift)
        shifted = (up > limit) | (down > limit)
        # The start of a sum at 0 is left null, so that equal states compare as equal.
        now = F.struct(up.alias("up"), F.when(up > 0, up_since).alias("up_since"), down.alias("down"), F.when(down > 0, down_since).alias("down_since"))
        return F.struct(F.when(shifted, begin).otherwise(now.cast(state)).alias("state"),
                        F.when(shifted, F.array_append(so_far["shifts"], found)).otherwise(so_far["shifts"]).alias("shifts"))

    scan = lambda first: F.aggregate("reports", F.struct(first.alias("state"), F.array().cast(f"array<{shift}>").alias("shifts")), add)
    return scan_states(spans, SERIES, begin, scan).select(*SERIES, F.inline("result.shifts"))


def daily_levels(numbers: DataFrame, size: int = 800) -> DataFrame:
    """A summary of each zone's numbers by data type, label and day: their count and a quantile sketch.

    `size` sets the sketch's accuracy: at 800, ranks are off by less than half a percent.  Sensors without a zone are left out.
    """
    rows = numbers.withColumn("zone", zone(F.col("sensorName"))).where("zone is not null")
    return rows.groupBy("zone", "dataType", "plotLabel", F.to_date("messageDate").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.kll_sketch_agg_double("number", size).alias("sketch"))


def levels_by_month(days: DataFrame, size: int = 800) -> DataFrame:
    """Count and 5th, 50th and 95th percentile by month, from daily summaries alone."""
    months = days.groupBy("zone", "dataType", "plotLabel", F.trunc("day", "month").alias("month")).agg(
        F.sum("readings").alias("readings"), F.kll_merge_agg_double("sketch", size).alias("sketch"))
    return months.select("zone", "dataType", "plotLabel", "month", "readings",
                         *[F.kll_sketch_get_quantile_double("sketch", F.lit(q / 100)).alias(f"p{q:02}") for q in (5, 50, 95)])
