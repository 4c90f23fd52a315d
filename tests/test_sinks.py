"""CSV dumps, the per-sensor export and the raw body archive round-trip exactly."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from gatehouse.options import LoadOptions
from gatehouse.plans.load import load_deliveries
from gatehouse.plans.warehouse import Warehouse
from gatehouse.sources import archive, csv as csv_io
from tests.helpers import body, deliveries, message

# Made-up awkward texts for the round trips.
ODD_TEXTS = ["", " outer spaces ", "a, comma", 'a "quote"', "µg/m^3 – ünïcode", "multi\nline", None, "back\\slash"]


def test_csv_round_trip_keeps_blanks_and_nulls(spark, scratch):
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(ODD_TEXTS)], "k string, v string")
    path = f"{scratch}/dump"
    csv_io.append_csv(df, path)
    csv_io.append_csv(df.where(F.col("k") == "1"), path)
    back = csv_io.read_csv_text(spark, path, ["k", "v"])
    assert sorted(map(tuple, back.collect()), key=str) == sorted(
        [(str(i), t) for i, t in enumerate(ODD_TEXTS)] + [("1", " outer spaces ")], key=str)
    headers = [open(os.path.join(path, f)).readline() for f in os.listdir(path) if f.endswith(".csv")]
    assert headers and all(h == "k,v\n" for h in headers)


def test_per_sensor_export_replaces_only_exported_sensors(spark, scratch):
    df = spark.createDataFrame([("A, one", "1"), ("A, one", "2"), ("B/two ", "3"), ("c%3", "4"), ("", "5")],
                               "sensorName string, v string")
    path = f"{scratch}/by_sensor"
    csv_io.export_partitioned(df, path, "sensorName")
    csv_io.export_partitioned(spark.createDataFrame([("B/two ", "9")], "sensorName string, v string"),
                              path, "sensorName")
    back = csv_io.read_partitioned_text(spark, path, "sensorName", ["sensorName", "v"])
    assert sorted(map(tuple, back.collect())) == [("", "5"), ("A, one", "1"), ("A, one", "2"), ("B/two ", "9"), ("c%3", "4")]


def test_archive_round_trip_and_replay(spark, scratch):
    # Made-up bodies, one deliberately truncated.
    bodies = [body([message(sensorName="Tem – µ \"x\"")]), None, "", '{"truncated": ', body([message()])]
    src = deliveries(spark, bodies)
    path = f"{scratch}/archive"
    archive.write_archive(src, path)
    back = archive.read_archive(spark, path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, src.collect()), key=str)
    a = load_deliveries(spark, Warehouse(spark, f"{scratch}/a"), src, "l1", LoadOptions()).measurements()
    b = load_deliveries(spark, Warehouse(spark, f"{scratch}/b"), back, "l1", LoadOptions()).measurements()
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
