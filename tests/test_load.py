"""The warehouse load: dimensions, facts, replays, batches and commits."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from gatehouse.options import LoadOptions
from gatehouse.plans.batches import arrival_cuts, arrived_between
from gatehouse.plans.load import load_deliveries, unprocessed
from gatehouse.plans.warehouse import Warehouse
from gatehouse.schemas import DELIVERIES, LOADED_COLUMNS, SENSOR_FIELDS, STATUS_TABLES
from gatehouse.sources import csv as csv_io
from gatehouse.sources.tables import read_table
from tests.helpers import body, deliveries, message

TABLES = ["sensors", "data_types", "plot_labels", "networks", "applications", "readings",
          *STATUS_TABLES, "rejects"]


def _seed(spark, folder):
    """A made-up already-loaded warehouse: two case variants of one sensor name."""
    spark.createDataFrame(
        [("b0000000-0000-0000-0000-000000000002", 3102, 58947, "Tem - Z01 - South - 1000001"),
         ("a0000000-0000-0000-0000-000000000001", 3102, 58947, "TEM - Z01 - SOUTH - 1000001"),
         ("c0000000-0000-0000-0000-000000000003", 3101, 60311, "CO2 - Z04 - Atrium - 1000002")],
        "sensorID string, applicationID int, networkID int, sensorName string",
    ).write.parquet(f"{folder}/sensors.parquet")
    spark.createDataFrame([("d1", "TemperatureData"), ("d2", "")], "dataTypeID string, dataType string") \
        .write.parquet(f"{folder}/data_types.parquet")
    spark.createDataFrame([("p1", "Celsius")], "plotLabelID string, plotLabel string") \
        .write.parquet(f"{folder}/plot_labels.parquet")
    return folder


def _bodies():
    return [
        body([message(), message(sensorName="Li - Z01 - Hall - 7", applicationID="3103", rawData="5%2cTrue",
                                 dataValue="5|True", dataType="LuxData|LightDetect", plotValues="5|1",
                                 plotLabels="Lux|Light")]),
        body([message(sensorName="LI - z01 - hall - 7", applicationID="43", rawData="6%2cFalse",
                      dataValue="6|False", dataType="LUXDATA|LightDetect", plotValues="6|0",
                      plotLabels="LUX|Light", pendingChange="True")]),
        None,
        body([message(dataMessageGUID="bad")]),
    ]


def _load_all(spark, scratch, bodies, load_id="l1", root="wh"):
    wh = Warehouse(spark, f"{scratch}/{root}", seed_dir=_seed(spark, f"{scratch}/seed-{root}"))
    res = load_deliveries(spark, wh, deliveries(spark, bodies), load_id, LoadOptions())
    return wh, res


def _rows(df, cols=LOADED_COLUMNS):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_members_first_spelling_and_existing_matches(spark, scratch):
    wh, res = _load_all(spark, scratch, _bodies())
    m = res.measurements().orderBy("delivery_id", "msg_pos", "token_pos").collect()
    assert len(m) == 1 + 2 + 2
    # An existing sensor matched ignoring case: the variant with the smallest id.
    assert m[0].sensorName == "TEM - Z01 - SOUTH - 1000001"
    # A new name keeps its first spelling; a later case variant finds it.
    assert {r.sensorName for r in m[1:]} == {"Li - Z01 - Hall - 7"}
    assert {r.dataType for r in m[1:] if r.token_pos == 0} == {"LuxData"}
    assert {r.plotLabel for r in m[1:] if r.token_pos == 0} == {"Lux"}
    sensors = wh.of_load("sensors", "l1").collect()
    assert [(s.sensorName, s.applicationID) for s in sensors] == [("Li - Z01 - Hall - 7", 3103)]
    assert {r.applicationID for r in wh.of_load("applications", "l1").collect()} == {3103, 43}
    assert wh.of_load("networks", "l1").count() == 0
    assert {r.delivery_id for r in wh.table("rejects").collect()} == {3, 4}


def test_facts_and_status_rows(spark, scratch):
    wh, res = _load_all(spark, scratch, _bodies())
    readings = wh.of_load("readings", "l1")
    assert readings.count() == 5 and readings.select("readingID").distinct().count() == 5
    for table, value in STATUS_TABLES.items():
        rows = wh.of_load(table, "l1")
        assert rows.count() == 5
        assert rows.join(readings, ["readingID", "dataMessageGUID"], "left_anti").count() == 0
    flags = {r.delivery_id: r.pendingChange for r in res.measurements().collect()}
    assert flags == {1: False, 2: True}


def test_replay_changes_nothing_and_resend_loads_again(spark, scratch):
    bodies = _bodies()
    wh, _ = _load_all(spark, scratch, bodies)
    before = {t: sorted(map(tuple, wh.table(t).collect())) for t in TABLES}
    load_deliveries(spark, wh, deliveries(spark, bodies), "l2", LoadOptions())
    after = {t: sorted(map(tuple, wh.table(t).collect())) for t in TABLES}
    assert after == before
    # The same first body under a new delivery id is a new delivery.
    load_deliveries(spark, wh, deliveries(spark, bodies[:1], start_id=100), "l3", LoadOptions())
    assert wh.table("readings").count() == len(before["readings"]) + 3
    assert wh.table("sensors").count() == len(before["sensors"])


def test_retried_load_overwrites_its_own_output(spark, scratch):
    wh, _ = _load_all(spark, scratch, _bodies())
    before = wh.table("readings").count()
    # A retry under the same load id, as after a failure before commit.
    load_deliveries(spark, wh, deliveries(spark, _bodies()), "l1", LoadOptions())
    assert wh.table("readings").count() == before


def test_uncommitted_load_is_invisible(spark, scratch):
    wh, _ = _load_all(spark, scratch, _bodies())
    before = wh.table("readings").count()
    extra = wh.of_load("readings", "l1").withColumn("readingID", F.concat(F.col("readingID"), F.lit("x")))
    wh.append("readings", extra, "half-written")
    assert wh.table("readings").count() == before
    assert wh.table("readings", ["half-written"]).count() == before + extra.count()


def test_batches_equal_one_load(spark, scratch):
    bodies = _bodies() + [body([message(sensorName="new - A", dataType="NewType", plotLabels="NewLabel")])]
    _, one = _load_all(spark, scratch, bodies, root="one")
    wh = Warehouse(spark, f"{scratch}/many", seed_dir=_seed(spark, f"{scratch}/seed-many"))
    all_deliveries = deliveries(spark, bodies)
    for i, ids in enumerate([[5], [2, 3], [1, 4]]):
        load_deliveries(spark, wh, all_deliveries.where(F.col("delivery_id").isin(ids)), f"b{i}", LoadOptions())
    many = wh.table("measurement_log").select(*LOADED_COLUMNS)
    key = ["delivery_id", "msg_pos", "token_pos", "rawData", "plotValue"]
    assert _rows(many, key) == _rows(one.measurements(), key)
    low = [F.lower(c).alias(c) for c in ["sensorName", "dataType", "plotLabel"]]
    assert _rows(many.select(*key, *low), key + ["sensorName"]) == \
        _rows(one.measurements().select(*key, *low), key + ["sensorName"])


def test_load_of_given_tables_matches_expected_counts(spark, small_dir, scratch):
    from gatehouse.sources.tables import read_table

    wh = Warehouse(spark, f"{scratch}/given", seed_dir=small_dir)
    res = load_deliveries(spark, wh, read_table(spark, small_dir, "deliveries"), "l1", LoadOptions())
    m = res.measurements()
    assert m.count() == m.select("delivery_id", "msg_pos", "token_pos").distinct().count()
    assert m.where(F.col("sensorName").isNull() | F.col("dataType").isNull()).count() == 0
    accepted = wh.table("_deliveries").where("accepted").count()
    assert accepted + wh.table("rejects").count() == read_table(spark, small_dir, "deliveries").count()


def test_shuffle_paths_give_the_same_load(spark, scratch, small_dir):
    """Every lookup forced onto the salted-shuffle path loads the same rows."""
    from gatehouse.sources.tables import read_table

    given = read_table(spark, small_dir, "deliveries")
    a = load_deliveries(spark, Warehouse(spark, f"{scratch}/a", seed_dir=small_dir), given, "l1", LoadOptions())
    b = load_deliveries(spark, Warehouse(spark, f"{scratch}/b", seed_dir=small_dir), given, "l1",
                        LoadOptions(max_broadcast_rows=0, salt_buckets=3))
    assert _rows(a.measurements()) == _rows(b.measurements())
    ids = ["readingID", "sensorID", "dataTypeID", "plotLabelID"]
    assert _rows(a.warehouse.of_load("measurement_log", "l1"), ids) == \
        _rows(b.warehouse.of_load("measurement_log", "l1"), ids)


def test_pattern_lookup(spark):
    from gatehouse.operators.dimensions import pattern_lookup

    incoming = spark.createDataFrame(
        [("plot_label", "HeatIndex_Celsius"), ("plot_label", "Celsius"), ("plot_label", "%Point"),
         ("plot_label", "a[b]"), ("sensor", "T_m%"), ("sensor", "lux")], "kind string, incoming string")
    stored = spark.createDataFrame(
        [("plot_label", "1", "HeatIndex-Celsius"), ("plot_label", "2", "HeatIndex_Celsius"),
         ("plot_label", "3", "CELSIUS"), ("plot_label", "4", "DewPoint"), ("plot_label", "5", "a[b]"),
         ("plot_label", "6", "ab"), ("sensor", "7", "Tem - A"), ("sensor", "8", "Tm"), ("sensor", "9", "LUX"),
         ("plot_label", "10", "lux")], "kind string, stored_id string, stored_name string")
    got = sorted((r.incoming, r.stored_id) for r in pattern_lookup(incoming, stored).collect())
    assert got == [("%Point", "4"), ("Celsius", "3"), ("HeatIndex_Celsius", "1"), ("HeatIndex_Celsius", "2"),
                   ("T_m%", "7"), ("a[b]", "5"), ("lux", "9")]


def test_integrity_clean_after_load_purge_rekey_and_dedup(spark, scratch):
    from gatehouse.operators import maintenance

    bodies = _bodies() + [_bodies()[0], body([message(sensorName="tem - z01 - south - 1000001 ")])]
    wh = Warehouse(spark, f"{scratch}/empty")
    load_deliveries(spark, wh, deliveries(spark, bodies), "l1", LoadOptions())
    names = ["sensors", "data_types", "plot_labels", "readings", *STATUS_TABLES]

    def violations(tables):
        return {r.constraint_name: r.violations for r in maintenance.integrity_report(tables).collect()
                if r.violations}

    tables = {n: wh.table(n) for n in names}
    assert violations(tables) == {}
    purged = maintenance.purge_network(tables, 58947)
    assert violations({**tables, **purged}) == {}
    mapping = maintenance.case_variant_sensors(tables["sensors"])
    assert mapping.count() == 1
    rekeyed = {**tables, "readings": maintenance.rekey_readings(tables["readings"], mapping),
               "sensors": maintenance.retire_sensors(tables["sensors"], mapping)}
    assert violations(rekeyed) == {}
    survivors = maintenance.surviving_readings(tables["readings"])
    gone = maintenance.deleted_reading_keys(tables["readings"], survivors)
    deduped = {**tables, "readings": survivors,
               **{t: maintenance.without_keys(tables[t], gone) for t in STATUS_TABLES}}
    assert violations(deduped) == {}
    assert survivors.count() < tables["readings"].count()


def test_snapshot_keeps_every_table_and_later_loads_continue(spark, scratch):
    wh, _ = _load_all(spark, scratch, _bodies())
    snap = wh.snapshot(f"{scratch}/snap")
    for t in TABLES + ["measurement_log", "_deliveries"]:
        assert sorted(map(tuple, snap.table(t).collect()), key=str) == sorted(map(tuple, wh.table(t).collect()), key=str)
    assert snap.committed_loads() == ["rewrite"]
    # Replaying into the snapshot loads nothing new; a new delivery loads.
    load_deliveries(spark, snap, deliveries(spark, _bodies()), "l2", LoadOptions())
    assert snap.table("readings").count() == wh.table("readings").count()
    load_deliveries(spark, snap, deliveries(spark, _bodies()[:1], start_id=50), "l3", LoadOptions())
    assert snap.table("readings").count() == wh.table("readings").count() + 3


def test_load_that_failed_and_is_retried_after_another_adds_nothing(spark, scratch, monkeypatch):
    src, wh = deliveries(spark, _bodies()), Warehouse(spark, f"{scratch}/wh")

    def fail(self, load_id):
        raise RuntimeError("stopped before the commit")

    with monkeypatch.context() as m:
        m.setattr(Warehouse, "commit", fail)
        with pytest.raises(RuntimeError):
            load_deliveries(spark, wh, src, "l1", csv_dir=f"{scratch}/csv")
    load_deliveries(spark, wh, src, "l2", csv_dir=f"{scratch}/csv")
    before = wh.counts(TABLES)
    for _ in range(2):  # the second time l1 is committed already
        load_deliveries(spark, wh, src, "l1", csv_dir=f"{scratch}/csv")
        assert wh.counts(TABLES) == before and before["readings"] == 5
        assert csv_io.read_csv_text(spark, f"{scratch}/csv/sensorData", SENSOR_FIELDS).count() == 5


def test_batches_part_deliveries_that_arrived_together(spark):
    one_time = datetime(2026, 4, 1)
    src = spark.createDataFrame([(i, one_time, "") for i in range(40)] + [(99, datetime(2026, 4, 2), "")], DELIVERIES)
    cuts = arrival_cuts(src, 4)
    parts = [[r.delivery_id for r in arrived_between(src, a, b).collect()] for a, b in zip([None, *cuts], [*cuts, None])]
    assert len(parts) == 4 and all(parts) and sorted(sum(parts, [])) == [*range(40), 99]


def test_batches_skip_files_by_arrival(spark, small_dir):
    src = read_table(spark, small_dir, "deliveries")
    spark.conf.set("spark.sql.maxMetadataStringLength", "5000")  # else the plan shows only the first filters
    plan = arrived_between(src, *arrival_cuts(src, 3))._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(received_at" in plan and "LessThanOrEqual(received_at" in plan


def test_bodies_never_cross_a_shuffle(spark, scratch):
    """Also if the ledger of processed deliveries is too large to broadcast."""
    src, wh = deliveries(spark, _bodies()), Warehouse(spark, f"{scratch}/wh")
    load_deliveries(spark, wh, src.where("delivery_id < 3"), "l1")
    plan = unprocessed(wh, src, LoadOptions(max_broadcast_rows=0))
    assert sorted(r.delivery_id for r in plan.collect()) == [3, 4]
    exchanges = [x for x in plan._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange" in x]
    assert not any("body" in x for x in exchanges)
