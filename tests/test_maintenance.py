"""Duplicate clean-up, integrity checks, purge and re-key, on hand-built rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from gatehouse.operators import maintenance
from gatehouse.plans import jobs
from gatehouse.schemas import STATUS_TABLES, WAREHOUSE

T0 = datetime(2026, 4, 1, 12, 0, 0)


def _readings(spark, rows):
    return spark.createDataFrame(rows, WAREHOUSE["readings"])


def _r(rid, guid="g1", sensor="s1", raw="1.0", value="1.0", plot="1.0", when=T0, dtype="d1", label="p1"):
    return (rid, guid, sensor, dtype, label, when, raw, value, plot)


def _sample(spark):
    return _readings(spark, [
        _r("r1"), _r("r2"), _r("r3", raw="1.0  ", value="1.0"),   # a group of three
        _r("r4", value="TRUE"), _r("r5", value="true "),          # case and trailing spaces
        _r("r6", raw=" 1.0"),                                     # a leading space counts
        _r("r7", guid="g2"), _r("r7", guid="g2"),                 # exact copies
        _r("r8", guid="g3", sensor="s2"),
    ])


def test_clean_up_finds_the_deleted_keys_once_for_all_status_tables(spark, scratch, monkeypatch):
    rows = _sample(spark).union(_readings(spark, [_r(None, guid="g4"), _r("r9", guid=None), _r("r10", guid=None)]))
    rows.write.parquet(f"{scratch}/readings.parquet")
    for table in STATUS_TABLES:
        status = rows.select("readingID", "dataMessageGUID", F.lit(None).alias("v"))
        columns = WAREHOUSE[table]
        status.select(*[F.col("v" if c.name not in status.columns else c.name).cast(c.dataType).alias(c.name) for c in columns]
                      ).write.parquet(f"{scratch}/{table}.parquet")
    plans, without_keys = [], maintenance.without_keys

    def watched(status, keys):
        plans.append(keys._jdf.queryExecution().optimizedPlan().toString())
        return without_keys(status, keys)

    monkeypatch.setattr(maintenance, "without_keys", watched)
    got = {r.table_name: r[1:] for r in jobs.duplicate_cascade_counts(spark, scratch).collect()}
    # r7's copy shares its key with the reading that stays; status rows without a whole key match none.
    assert got == {"readings": (12, 5, 7), **{t: (12, 3, 9) for t in STATUS_TABLES}}
    assert len(plans) == len(STATUS_TABLES) and not any("Join" in p for p in plans)


def test_delete_and_list_partition_the_input(spark):
    df = _sample(spark)
    kept = maintenance.surviving_readings(df)
    listed = maintenance.duplicate_readings(df)
    assert sorted(r.readingID for r in kept.collect()) == ["r1", "r4", "r6", "r7", "r8"]
    assert sorted((r.readingID, r.rownum) for r in listed.collect()) == [("r2", 2), ("r3", 3), ("r5", 2), ("r7", 2)]
    assert kept.count() + listed.count() == df.count()
    # Idempotent.
    assert sorted(map(tuple, maintenance.surviving_readings(kept).collect())) == sorted(map(tuple, kept.collect()))


def test_deleted_keys_spare_keys_of_survivors(spark):
    df = _sample(spark)
    gone = maintenance.deleted_reading_keys(df, maintenance.surviving_readings(df))
    assert {(r.readingID, r.dataMessageGUID) for r in gone.collect()} == {("r2", "g1"), ("r3", "g1"), ("r5", "g1")}


def test_hot_groups_rank_like_the_window(spark):
    """A group of copies holding most rows is ranked across tasks, with the window's numbers."""
    rows = [_r(f"r{i:05d}") for i in range(3000)] + [_r(f"x{i}", guid=f"g{i % 7}") for i in range(40)]
    rows += [_r("r00007")]  # an exact copy inside the hot group
    df = _readings(spark, rows).repartition(5)
    want = sorted(map(tuple, maintenance.rank_duplicates(df, hot_rows=10**9).collect()))
    for threshold in [100, 1]:
        assert sorted(map(tuple, maintenance.rank_duplicates(df, hot_rows=threshold).collect())) == want


def test_estimate_is_close(spark):
    rows = [_r(f"r{i}", guid=f"g{i % 500}", value=str(i % 3)) for i in range(3000)]
    est = maintenance.duplicate_estimate(_readings(spark, rows)).first()
    exact = maintenance.surviving_readings(_readings(spark, rows)).count()
    assert est.total == 3000
    assert abs(est.distinct_estimate - exact) <= 0.02 * exact
    assert est.duplicates_estimate == est.total - est.distinct_estimate


def _warehouse(spark):
    sensors = spark.createDataFrame(
        [("s1", 1, 10, "A"), ("s2", 1, 20, " a "), ("s3", 2, 20, "B"), ("s3", 2, 20, "B"), (None, 2, 20, None)],
        WAREHOUSE["sensors"])
    data_types = spark.createDataFrame([("d1", "T")], WAREHOUSE["data_types"])
    plot_labels = spark.createDataFrame([("p1", "L"), ("p2", None)], WAREHOUSE["plot_labels"])
    readings = _readings(spark, [_r("r1"), _r("r2", sensor="s9"), _r("r3", sensor="s2", dtype="dx"),
                                 _r("r3", sensor="s2", dtype="dx"), _r("r4", sensor="s3")])
    status = spark.createDataFrame([("r1", "g1", 1.0), ("r1", "g1", None), ("rx", "g1", 2.0), (None, "g1", 3.0)],
                                   WAREHOUSE["signal_status"])
    empty = {t: spark.createDataFrame([], WAREHOUSE[t]) for t in ["battery_status", "pending_changes",
                                                                  "sensor_voltage"]}
    return {"sensors": sensors, "data_types": data_types, "plot_labels": plot_labels, "readings": readings,
            "signal_status": status, **empty}


def test_integrity_report(spark):
    got = {r.constraint_name: r.violations for r in maintenance.integrity_report(_warehouse(spark)).collect()}
    assert got["pk_sensors"] == 3            # two copies of s3 and one null key
    assert got["pk_readings"] == 2
    assert got["fk_readings_sensors"] == 1   # s9
    assert got["fk_readings_data_types"] == 2
    assert got["fk_signal_status_readings"] == 1  # rx; the null reference is not checked
    assert got["nn_plot_labels_plotLabel"] == 1
    assert got["nn_signal_status_readingID"] == 1
    assert got["pk_plot_labels"] == 0 and got["fk_battery_status_readings"] == 0
    assert "nn_sensors_sensorName" not in got and "nn_signal_status_signalStrength" not in got


def test_orphans(spark):
    t = _warehouse(spark)
    out = maintenance.orphan_readings(t["readings"], t["sensors"], t["data_types"], t["plot_labels"])
    got = sorted((r.readingID, r.missing_sensor, r.missing_data_type, r.missing_plot_label) for r in out.collect())
    assert got == [("r2", True, False, False), ("r3", False, True, False), ("r3", False, True, False)]


def test_purge_network_cascade(spark):
    t = _warehouse(spark)
    out = maintenance.purge_network(t, 20)
    assert sorted(r.sensorID for r in out["sensors"].collect()) == ["s1"]
    assert sorted(r.readingID for r in out["readings"].collect()) == ["r1", "r2"]
    assert out["signal_status"].count() == 4


def test_case_variants_and_rekey(spark):
    t = _warehouse(spark)
    mapping = maintenance.case_variant_sensors(t["sensors"])
    assert [tuple(r) for r in mapping.collect()] == [("s2", "s1", " a ", "A")]
    rekeyed = maintenance.rekey_readings(t["readings"], mapping)
    assert rekeyed.count() == t["readings"].count()
    assert sorted(r.sensorID for r in rekeyed.collect()) == ["s1", "s1", "s1", "s3", "s9"]
    assert sorted(r.sensorID or "" for r in maintenance.retire_sensors(t["sensors"], mapping).collect()) == \
        ["", "s1", "s3", "s3"]
    assert rekeyed.where(F.col("sensorID") == "s2").count() == 0


def test_shuffle_paths_agree(spark):
    t = _warehouse(spark)
    a = sorted(map(tuple, maintenance.integrity_report(t).collect()))
    b = sorted(map(tuple, maintenance.integrity_report(t, max_broadcast_rows=0, salt_buckets=3).collect()))
    assert a == b
    args = (t["readings"], t["sensors"], t["data_types"], t["plot_labels"])
    assert sorted(map(tuple, maintenance.orphan_readings(*args).collect())) == \
        sorted(map(tuple, maintenance.orphan_readings(*args, max_broadcast_rows=0, salt_buckets=3).collect()))
    assert sorted(map(tuple, maintenance.purge_network(t, 20, max_broadcast_rows=0)["signal_status"].collect()),
                  key=str) == sorted(map(tuple, maintenance.purge_network(t, 20)["signal_status"].collect()), key=str)
