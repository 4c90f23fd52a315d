"""Streaming jobs equal their batch counterparts across batches and restarts."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from gatehouse.options import LoadOptions
from gatehouse.plans.load import load_deliveries
from gatehouse.plans.warehouse import Warehouse
from gatehouse.schemas import DELIVERIES, LOADED_COLUMNS
from gatehouse.streaming.attempts import attempt_counter_stream, current_attempts
from gatehouse.streaming.ingest import envelope_stream
from gatehouse.streaming.silence import alert_events, open_alerts, silence_watch
from tests.helpers import body, deliveries, message


def _bodies():
    return [
        body([message(sensorName="Tem - A", messageDate="2026-04-25 20:00:00")]),
        body([message(sensorName="TEM - a", messageDate="2026-04-20 08:00:00")]),  # late, other case
        body([message(dataMessageGUID="bad")]),
        body([message(sensorName="Li - B", rawData="1%2c2", dataValue="1|2", dataType="x|y", plotValues="1|2",
                      plotLabels="a|b")]),
    ]


def test_envelope_stream_equals_batch_across_restart(spark, scratch):
    src = deliveries(spark, _bodies() + [_bodies()[0]])
    landing = f"{scratch}/landing"
    for i, ids in enumerate([[1, 2], [3], [4, 5]]):
        src.where(F.col("delivery_id").isin(ids)).coalesce(1).write.parquet(f"{landing}/part={i}")
    wh = Warehouse(spark, f"{scratch}/wh")
    ckpt = f"{scratch}/ckpt"
    q = envelope_stream(spark, f"{landing}/part=0", wh, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    # Restart on the same checkpoint over the whole landing folder.
    q = envelope_stream(spark, landing, wh, f"{scratch}/ckpt2", max_files_per_trigger=1)
    q.awaitTermination()
    q = envelope_stream(spark, landing, wh, f"{scratch}/ckpt2", max_files_per_trigger=1)
    q.awaitTermination()
    streamed = wh.table("measurement_log").select(*LOADED_COLUMNS)
    batch = load_deliveries(spark, Warehouse(spark, f"{scratch}/batch"), src, "l1", LoadOptions()).measurements()
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))
    assert wh.table("rejects").count() == 1


def test_new_checkpoint_never_overwrites_earlier_loads(spark, scratch):
    src = deliveries(spark, _bodies())
    first, second = f"{scratch}/first", f"{scratch}/second"
    src.where(F.col("delivery_id") <= 2).coalesce(1).write.parquet(first)
    src.where(F.col("delivery_id") > 2).coalesce(1).write.parquet(second)
    wh = Warehouse(spark, f"{scratch}/wh")
    envelope_stream(spark, first, wh, f"{scratch}/ckpt-a").awaitTermination()
    before = wh.table("readings").count()
    # A second stream with its own checkpoint: its batch ids start at 0 again.
    envelope_stream(spark, second, wh, f"{scratch}/ckpt-b").awaitTermination()
    batch = load_deliveries(spark, Warehouse(spark, f"{scratch}/batch"), src, "l1", LoadOptions())
    assert before > 0
    assert wh.table("readings").count() == batch.warehouse.table("readings").count()


def test_attempt_batch_stopped_midway_counts_once(spark, scratch):
    """A version that a stopped batch left behind is replaced when the batch runs again."""
    events = spark.createDataFrame([(i, datetime(2026, 2, 2, 0, 0, i), "9.9.9.9") for i in range(4)],
                                   "event_id long, event_time timestamp_ntz, event string")
    events.coalesce(1).write.parquet(f"{scratch}/events")
    allow = spark.createDataFrame([], "ipAddress string, ipID string, ipName string, ipDescription string")
    prior = spark.createDataFrame([("9.9.9.9", 10)], "IPAddress string, Attempts long")
    spark.createDataFrame([("9.9.9.9", 12)], prior.schema).write.parquet(f"{scratch}/attempts/version=0")
    attempt_counter_stream(spark, f"{scratch}/events", allow, prior, f"{scratch}/attempts", f"{scratch}/ckpt").awaitTermination()
    assert [tuple(r) for r in current_attempts(spark, prior, f"{scratch}/attempts").collect()] == [("9.9.9.9", 14)]


def test_attempt_streams_on_new_checkpoints_add_up(spark, scratch):
    rows = [(i, datetime(2026, 2, 2, 0, 0, i), "9.9.9.9") for i in range(6)]
    events = spark.createDataFrame(rows, "event_id long, event_time timestamp_ntz, event string")
    events.where("event_id < 2").coalesce(1).write.parquet(f"{scratch}/a")
    events.where("event_id >= 2").coalesce(1).write.parquet(f"{scratch}/b")
    allow = spark.createDataFrame([], "ipAddress string, ipID string, ipName string, ipDescription string")
    prior = spark.createDataFrame([], "IPAddress string, Attempts long")
    for part in ["a", "b"]:
        attempt_counter_stream(spark, f"{scratch}/{part}", allow, prior, f"{scratch}/attempts-{part}",
                               f"{scratch}/ckpt-{part}").awaitTermination()
        prior = current_attempts(spark, prior, f"{scratch}/attempts-{part}")
    assert {r.IPAddress: r.Attempts for r in prior.collect()} == {"9.9.9.9": 6}


def test_stream_jobs_read_folder_tables(spark, scratch, small_dir):
    from gatehouse.plans import jobs
    from gatehouse.sources.tables import read_table

    folder = f"{scratch}/tables"
    for name in ["deliveries", "sensors", "data_types", "plot_labels", "logon_events", "ip_allowlist",
                 "ip_attempts"]:
        read_table(spark, small_dir, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    a = sorted(map(tuple, jobs.envelope_stream_load(spark, folder).collect()))
    assert a == sorted(map(tuple, jobs.envelope_stream_load(spark, small_dir).collect()))
    b = sorted(map(tuple, jobs.attempt_counter_stream(spark, folder).collect()), key=str)
    assert b == sorted(map(tuple, jobs.attempt_counter_merge(spark, small_dir).collect()), key=str)


@pytest.mark.parametrize("order", [[0, 1, 2, 3, 4], [4, 2, 0, 3, 1]])
def test_silence_is_noticed_without_the_device(spark, scratch, order):
    """Deliveries land in any order, one for each micro-batch, with a stop after the third."""
    at = lambda day, hour=12: datetime(2026, 4, day, hour)
    sent = lambda device, day, name=None: message(sensorID=device, sensorName=name or f"Tem - {device}", messageDate=f"{at(day):%Y-%m-%d %H:%M:%S}")
    landed = [(at(1), body([sent("a", 1), sent("b", 1, "B2"), sent("b", 1, "B1")])), (at(2), body([sent("a", 2), sent("a", 2)])),
              (at(3), "not a delivery"), (at(4), body([sent("b", 4, "Zb")])), (at(4, 13), body([sent("b", 1), sent("c", 3), sent("d", 4)]))]
    frame = lambda i: spark.createDataFrame([(i, *landed[i])], DELIVERIES).coalesce(1)
    for part in (order[:3], order[3:]):
        for i in part:
            frame(i).write.mode("append").parquet(f"{scratch}/landed")
            silence_watch(spark, f"{scratch}/landed", f"{scratch}/watch", f"{scratch}/ckpt", max_files_per_trigger=1).awaitTermination()
    got = sorted(map(tuple, open_alerts(spark, f"{scratch}/watch").collect()))
    assert got == [("a", "Tem - a", at(2), 3), ("c", "Tem - c", at(3), 1)]
    events = sorted((r["at"], r.deviceID, r.event) for r in alert_events(spark, f"{scratch}/watch").collect())
    if order[0] == 0:
        assert events == [(at(3), "b", "raised"), (at(4), "a", "raised"), (at(4), "b", "closed"), (at(4, 13), "c", "raised")]
    for device in "abcd":  # alerts are raised and closed in turns
        own = [e for _, d, e in events if d == device]
        assert own.count("raised") - own.count("closed") == (device in "ac")
