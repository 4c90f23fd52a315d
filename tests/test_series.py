"""Ordered scans and measured series against plain restatements; readings are made up."""

from __future__ import annotations

import random
import statistics
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from gatehouse.operators import series
from gatehouse.operators.sequences import with_last, with_total

START = datetime(2026, 3, 1)
NUMBERS = ("readingID string, dataMessageGUID string, sensorID string, sensorName string, dataType string, plotLabel string, "
           "messageDate timestamp_ntz, number double")


def _numbers(spark, rows):
    """Rows of (sensor, zone, data type, label, seconds after START, number)."""
    return spark.createDataFrame([(f"r{i}", f"g{i}", s, f"Fam - {z} - {s}", t, p, START + timedelta(seconds=m), float(n))
                                  for i, (s, z, t, p, m, n) in enumerate(rows)], NUMBERS)


@pytest.mark.parametrize("seconds", [1, 50, 10**9])
def test_scans_are_the_same_for_any_span(spark, seconds):
    rng = random.Random(8)
    rows = [(rng.choice(["a", "a", "b", None]), START + timedelta(seconds=rng.randrange(300)), i, rng.choice([None, 1, 2, 3])) for i in range(400)]
    df = spark.createDataFrame(rows, "k string, at timestamp_ntz, i int, v int").repartition(3)
    order = ["at", "i"]
    got = {r.i: r.last for r in with_last(df, ["k"], order, F.col("v"), "last", seconds=seconds).collect()}
    sums = {r.i: r.total for r in with_total(df, ["k"], order, F.col("i"), "total", seconds=seconds).collect()}
    last, total, want, want_sums = {}, {}, {}, {}
    for k, _, i, v in sorted(rows, key=lambda r: r[1:3]):
        want[i] = last.get(k)
        last[k] = v if v is not None else last.get(k)
        total[k] = want_sums[i] = total.get(k, 0) + i
    assert got == want and sums == want_sums


def _plain_shifts(points):
    """points: sorted (time, value) of one series."""
    values = [v for _, v in points]
    mean, spread = statistics.fmean(values), statistics.pstdev(values)
    sums, since, out = {"up": 0.0, "down": 0.0}, {}, []
    for at, v in points:
        for name, sign in (("up", 1), ("down", -1)):
            if sums[name] == 0:
                since[name] = at
            total = sums[name] + sign * (v - mean) / spread - 0.5
            sums[name] = 0.0 if total < 1e-9 else total
        for name in sums:
            if sums[name] > 4.77:
                out.append((at, name, since[name]))
                sums = {"up": 0.0, "down": 0.0}
                break
    return out


@pytest.mark.parametrize("span_seconds", [600, 7200, 10**9])
def test_shifts_are_the_same_for_any_span(spark, span_seconds):
    rng = random.Random(9)
    rows, want = [], []
    for sensor in ("a", "b", "c"):
        level, points = 0.0, []
        for t in range(0, 60_000, 300):
            level += rng.choice([0] * 30 + [3, -3])
            points.append((START + timedelta(seconds=t), level + rng.gauss(0, 1)))
            rows.append((sensor, "Z1", "T", "L", t, points[-1][1]))
        want += [(sensor, "T", "L", *s) for s in _plain_shifts(points)]
    rows += [("flat", "Z1", "T", "L", t, 5) for t in range(9)]
    rows += [("even", "Z1", "T", "L", t, n) for t in range(9) for n in (4, 6)]  # reports of equal means
    got = series.lasting_shifts(_numbers(spark, rows), span_seconds=span_seconds)
    assert len(want) > 10 and sorted(map(tuple, got.collect())) == sorted(want)


def test_grid(spark):
    rows = [("a", "Z", "T", "L", s, n) for s, n in ((0, 1), (0, 3), (1500, 7), (1800, 8), (9000, 0), (9001, 1), (20_400, 5), (30_001, 5))]
    rows += [("a", "Z", "Count", "L", 0, 1)]
    got = {int((r.grid_time - START).total_seconds()): round(r.value, 9) for r in series.regular_series(_numbers(spark, rows)).collect()}
    want = {0: 2, 600: 4, 1200: 6} | {t: 8 - 8 * (t - 1800) / 7200 for t in range(1800, 9001, 600)} | {20_400: 5}
    assert got == {t: round(v, 9) for t, v in want.items()}


def test_latest_temperature(spark):
    temperature, co2 = series.TEMPERATURE, series.CO2
    rows = [("t", " z1", *temperature, 100, 20), ("u", "Z1", *temperature, 100, 22), ("t", "Z1", *temperature, 200_000, 30),
            *[("c", "Z1", *co2, s, s) for s in (99, 100, 199_999, 200_000)], ("d", "", *co2, 300, 1), ("e", "Z2", *co2, 300, 2)]
    got = {r.co2: (r.zone, r.temperature_at and int((r.temperature_at - START).total_seconds()), r.temperature)
           for r in series.co2_with_temperature(_numbers(spark, rows)).collect()}
    assert got == {99: ("Z1", None, None), 100: ("Z1", 100, 21), 199_999: ("Z1", 100, 21), 200_000: ("Z1", 200_000, 30),
                   1: (None, None, None), 2: ("Z2", None, None)}


def test_monthly_levels_are_within_a_percent(spark):
    rng = random.Random(10)
    values = {n: [rng.choice([rng.gauss(0, 1), 7.0]) for _ in range(n)] for n in (1, 30, 40_000)}
    rows = [(f"s{n}", f"Z{n}", "T", "L", rng.randrange(28 * 86_400), v) for n, numbers in values.items() for v in numbers]
    got = series.levels_by_month(series.daily_levels(_numbers(spark, rows))).collect()
    assert {(r.zone, r.month, r.readings) for r in got} == {(f"Z{n}", START.date(), n) for n in values}
    for r in got:
        numbers = values[r.readings]
        for q, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert sum(x <= v for x in numbers) >= (q - 0.01) * len(numbers)
            assert sum(x < v for x in numbers) <= (q + 0.01) * len(numbers)
