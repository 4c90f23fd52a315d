"""Long-term views against plain restatements; readings are made up."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from gatehouse.operators import history
from gatehouse.schemas import WAREHOUSE

START = datetime(2026, 3, 1)


def _readings(spark, rows):
    """Rows of (guid, sensor, type, label, minutes after START, raw, data, plot)."""
    return spark.createDataFrame(
        [(f"r{i}", g, s, t, p, START + timedelta(minutes=m), a, b, c) for i, (g, s, t, p, m, a, b, c) in enumerate(rows)],
        WAREHOUSE["readings"])


def test_air_quality_values_move_once(spark):
    labels = spark.createDataFrame([("h", "µg/m^3"), ("1", "PM1"), ("25", "PM2.5"), ("10", "PM10")], "plotLabelID string, plotLabel string")
    off = [("g", "s", "t", p, 0, raw, data, "x") for p, raw, data in
           (("h", "r25", "d1"), ("1", "r10", "d25"), ("25", "r1", "d10"), ("10", " ", ""))]
    fine = [("f", *r[1:5], r[5].strip() or "7", r[6] or "8", "x") for r in off]
    short = [("k", *r[1:]) for r in off[1:]]
    unknown = [("u", *r[1:]) for r in off] + [("u", "s", "t", "?", 0, "1", "2", "x")]
    before = _readings(spark, off + fine + short + unknown)
    once = history.repaired_air_quality(before, labels)
    got = {(r.dataMessageGUID, r.plotLabelID): (r.rawData, r.dataValue) for r in once.collect()}
    want = {(r.dataMessageGUID, r.plotLabelID): (r.rawData, r.dataValue) for r in before.collect()}
    want |= {("g", "h"): ("0", "0"), ("g", "1"): ("r1", "d1"), ("g", "25"): ("r25", "d25"), ("g", "10"): ("r10", "d10")}
    assert got == want
    assert sorted(map(tuple, history.repaired_air_quality(once, labels).collect())) == sorted(map(tuple, once.collect()))


def test_occupancy_periods(spark):
    types = spark.createDataFrame([("m", "MotionDetect"), ("o", "Other")], "dataTypeID string, dataType string")
    marks = [(0, "1"), (30, " 1 "), (30, "0"), (61, "1"), (70, "0"), (80, "1"), (90, "True"), (110, "1")]
    rows = [("g", "s", "m", "l", m, "", "", v) for m, v in marks] + [("g", "s", "o", "l", 75, "", "", "1"), ("g", "z", "m", "l", 5, "", "", "0")]
    got = history.occupancy_periods(_readings(spark, rows), types).collect()
    minutes = lambda t: int((t - START).total_seconds() // 60)
    assert sorted((r.sensorID, minutes(r.started), minutes(r.ended), r.reports) for r in got) == [
        ("s", 0, 30, 2), ("s", 61, 61, 1), ("s", 80, 110, 2)]


def test_zone_is_occupied_for_ten_minutes(spark):
    rng = random.Random(1)
    rows = [(f"Fam - {z} - x", t, rng.randrange(0, 40_000), v) for z in (" z1", "Z2") for t, v in
            [("MotionDetect", "1")] * 30 + [("MotionDetect", "0")] * 30 + [("CO2", "5")] * 400]
    df = spark.createDataFrame([(n, t, "l", START + timedelta(seconds=s), v, float(v)) for n, t, s, v in rows],
                               "sensorName string, dataType string, plotLabel string, messageDate timestamp_ntz, plotValue string, number double")
    got = {r.zone: (r.readings_occupied, r.readings_vacant) for r in history.occupied_zone_conditions(df).collect()}
    want = {}
    for name in (" z1", "Z2"):
        own = [r for r in rows if f"- {name} -" in r[0]]
        motions = [s for _, t, s, v in own if t == "MotionDetect" and v == "1"]
        busy = sum(any(0 <= s - m <= 600 for m in motions) for _, t, s, _ in own if t == "CO2")
        want[name.strip().upper()] = (busy, 400 - busy)
    assert got == want


def test_hours_and_zones(spark):
    df = spark.createDataFrame([("a - b", datetime(2026, 3, 29, 2, 59, 59)), (None, datetime(1969, 12, 31, 23, 30)), ("a -  - c", START)],
                               "sensorName string, messageDate timestamp_ntz")
    numbers = df.selectExpr("*", "'s' AS sensorID", "'t' AS dataType", "'l' AS plotLabel", "1D AS number")
    assert {r.hour for r in history.hourly_rollup(numbers).collect()} == {datetime(2026, 3, 29, 2), datetime(1969, 12, 31, 23), START}
    assert [r[0] for r in df.select(history.zone(F.col("sensorName"))).collect()] == ["B", None, None]
