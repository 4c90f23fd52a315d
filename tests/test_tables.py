"""Table DDL and the patch overlay."""

from __future__ import annotations

from gatehouse.operators.joins import patch_overlay
from gatehouse.plans import ddl
from gatehouse.schemas import WAREHOUSE


def test_create_truncate_drop(spark, scratch):
    names = ddl.create_tables(spark, "gatehouse_test_db", f"{scratch}/db")
    assert names.index("sensors") < names.index("readings") < names.index("signal_status")
    for t in names:
        assert spark.table(f"gatehouse_test_db.{t}").schema == WAREHOUSE[t]
    spark.createDataFrame([(1, None)], WAREHOUSE["applications"]).write.insertInto("gatehouse_test_db.applications")
    assert spark.table("gatehouse_test_db.applications").count() == 1
    order = ddl.truncate_tables(spark, "gatehouse_test_db")
    assert order[0] == "sensor_voltage" and order[-1] == "applications"
    assert spark.table("gatehouse_test_db.applications").count() == 0
    ddl.drop_tables(spark, "gatehouse_test_db")
    assert not spark.catalog.tableExists("gatehouse_test_db.readings")
    spark.sql("DROP DATABASE gatehouse_test_db")


def test_patch_overlay(spark):
    base = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (3, None, 30)], "k int, x string, y int")
    patch = spark.createDataFrame([(1, "A", None), (3, "C", True), (4, "D", False)], "k int, x string, z boolean")
    out = {r.k: (r.x, r.y, r.z) for r in patch_overlay(patch, base, ["k"]).collect()}
    assert patch_overlay(patch, base, ["k"]).columns == ["k", "x", "y", "z"]
    assert out == {1: ("A", 10, None), 2: ("b", 20, None), 3: ("C", 30, True), 4: ("D", None, False)}
