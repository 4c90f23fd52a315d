"""Readings report, orderings, pivot and device-health report."""

from __future__ import annotations

from datetime import datetime

import pytest

from gatehouse.operators import reports
from gatehouse.schemas import WAREHOUSE


def _tables(spark):
    sensors = spark.createDataFrame([("s1", 1, 1, "Beta"), ("s2", 1, 1, "alpha"), ("s3", 1, 1, None)],
                                    WAREHOUSE["sensors"])
    types = spark.createDataFrame([("d1", "Micrograms"), ("d2", "PPM")], WAREHOUSE["data_types"])
    labels = spark.createDataFrame([("p1", "PM2.5"), ("p2", "Instantaneous")], WAREHOUSE["plot_labels"])
    def t(hour):
        return datetime(2026, 4, 1, hour, 0, 0)

    readings = spark.createDataFrame([
        ("r1", "g", "s1", "d1", "p1", t(1), "1", "1", "1.5"),
        ("r2", "g", "s1", "d1", "p1", t(3), "1", "1", "2"),
        ("r3", "g", "s2", "d2", "p2", t(2), "1", "1", "NaN"),
        ("r4", "g", "s3", "d2", "p2", t(5), "1", "1", "7"),
        ("r5", "g", "s9", "d2", "p2", t(4), "1", "1", "7"),
        ("r6", "g", "s2", "d1", "p1", t(6), "1", "1", "True"),
    ], WAREHOUSE["readings"])
    return readings, sensors, types, labels


def test_report_inner_joins(spark):
    report = reports.readings_report(*_tables(spark))
    assert report.columns == ["sensorName", "messageDate", "rawData", "dataValue", "dataType", "plotValue",
                              "plotLabel"]
    assert report.count() == 5


def test_report_with_shuffled_lookups_equals_broadcast(spark):
    a = reports.readings_report(*_tables(spark))
    b = reports.readings_report(*_tables(spark), max_broadcast_rows=0, salt_buckets=3)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_orderings(spark):
    report = reports.readings_report(*_tables(spark))
    dates = [r.messageDate for r in reports.newest_first(report).collect()]
    assert dates == sorted(dates, reverse=True)
    names = [r.sensorName for r in reports.sorted_by_column(report, "sensorName").collect()]
    assert names == ["Beta", "Beta", "alpha", "alpha", None]
    assert reports.preview(report, 2).count() == 2


def test_pivot(spark):
    report = reports.readings_report(*_tables(spark))
    out = reports.measurement_pivot(report, [("Micrograms", "PM2.5"), ("PPM", "Instantaneous"), ("X", "Y")])
    assert out.columns == ["sensorName", "plotValue__Micrograms__PM2_5", "plotValue__PPM__Instantaneous",
                           "plotValue__X__Y"]
    got = {r.sensorName: tuple(r)[1:] for r in out.collect()}
    assert got == {"Beta": (3.5, None, None), "alpha": (None, None, None)}


def test_pivot_name_collision(spark):
    report = reports.readings_report(*_tables(spark))
    with pytest.raises(ValueError):
        reports.pivot_table(report, ["plotValue"], ["sensorName"], ["dataType", "plotLabel"],
                            [("a.b", "c"), ("a_b", "c")])


def test_status_report(spark):
    readings = _tables(spark)[0]
    def mk(table, rows):
        return spark.createDataFrame(rows, WAREHOUSE[table])

    status = {
        "signal_status": mk("signal_status", [("r1", "g", 5.0), ("r1", "g", 9.0), ("zz", "g", 1.0)]),
        "battery_status": mk("battery_status", [("r1", "g", None)]),
        "pending_changes": mk("pending_changes", [("r1", "g", False), ("r1", "g", True), ("r2", "g", False)]),
        "sensor_voltage": mk("sensor_voltage", []),
    }
    out = {r.readingID: r for r in reports.reading_status_report(readings, status).collect()}
    assert len(out) == 6
    assert (out["r1"].signalStrength, out["r1"].batteryLevel, out["r1"].pendingChange) == (9.0, None, True)
    assert out["r2"].pendingChange is False and out["r3"].signalStrength is None
