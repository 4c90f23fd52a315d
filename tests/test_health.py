"""Device-health views against brute-force computations in plain Python."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from gatehouse.operators import health, reports
from gatehouse.schemas import STATUS_TABLES, WAREHOUSE


def _readings(n=400, seed=7):
    rnd = random.Random(seed)
    start = datetime(2026, 2, 2, 22, 0, 0)
    rows = []
    for i in range(n):
        sensor = rnd.choice(["hot", "hot", "hot", "s1", "s2", None])
        when = start + timedelta(minutes=rnd.choice([0, 5, 10, 40, 90, 600]) * rnd.randint(0, 12))
        rows.append((f"r{i:04d}", f"g{i % 97}", sensor, "d", "p", when, "1", "1", "1"))
    # An odd row: same message date twice for one sensor (one report).
    rows.append(("r9999", "g1", "s1", "d", "p", start, "1", "1", "1"))
    return rows


def test_reporting_gaps_match_brute_force(spark):
    rows = _readings()
    df = spark.createDataFrame(rows, WAREHOUSE["readings"])
    got = sorted(tuple(r) for r in health.reporting_gaps(df, 1800).collect())
    assert sorted(tuple(r) for r in health.reporting_gaps(df, 1800, hot_rows=5).collect()) == got
    want = []
    for sensor in {r[2] for r in rows if r[2] is not None}:
        dates = sorted({r[5] for r in rows if r[2] == sensor})
        for a, b in zip(dates, dates[1:]):
            if (b - a).total_seconds() > 1800:
                want.append((sensor, a, b, int((b - a).total_seconds())))
    assert got == sorted(want)


def test_latest_health_matches_brute_force(spark):
    rows = _readings()
    readings = spark.createDataFrame(rows, WAREHOUSE["readings"])
    battery = [(r[0], r[1], i % 101) for i, r in enumerate(rows)]
    status = {t: spark.createDataFrame([], WAREHOUSE[t]) for t in STATUS_TABLES}
    status["battery_status"] = spark.createDataFrame(battery, WAREHOUSE["battery_status"])
    sensors = spark.createDataFrame([("hot", 1, 1, "Hot one"), ("s1", 1, 1, "S1")], WAREHOUSE["sensors"])
    out = {r.sensorID: r for r in health.latest_sensor_health(
        reports.reading_status_report(readings, status), sensors).collect()}
    level = {(r[0], r[1]): b for r, (_, _, b) in zip(rows, battery)}
    for sensor in ["hot", "s1", "s2"]:
        mine = [r for r in rows if r[2] == sensor]
        last = max(mine, key=lambda r: (r[5], r[0], r[1]))
        assert out[sensor].readings == len(mine)
        assert out[sensor].last_message_date == last[5]
        assert out[sensor].batteryLevel == level[(last[0], last[1])]
    assert out["hot"].sensorName == "Hot one" and out["s2"].sensorName is None
    assert None not in out
