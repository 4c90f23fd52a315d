"""Jobs without a SQL statement, checked on the given tables against brute force."""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from gatehouse.options import LoadOptions
from gatehouse.plans import jobs
from gatehouse.sources.envelopes import parse_deliveries
from gatehouse.sources.tables import read_table


def _host(event):
    if event is None:
        return None
    if not event.startswith("<"):
        return event[:15]
    try:
        root = ET.fromstring(event)
    except ET.ParseError:
        return None
    node = root.find("ClientHost") if root.tag == "EVENT_INSTANCE" else None
    return None if node is None else (node.text or "")[:15]


def _status(host, entries):
    key = None if host is None else host.rstrip(" ").lower()
    if key is not None and key in entries:
        return "exact"
    if host is not None and "." in host and (host[:host.rfind(".")] + ".*").rstrip(" ").lower() in entries:
        return "range"
    return "unlisted"


def _brute_force(folder):
    events = pq.read_table(f"{folder}/logon_events.parquet").to_pylist()
    allow = pq.read_table(f"{folder}/ip_allowlist.parquet").to_pylist()
    entries = {a["ipAddress"].rstrip(" ").lower() for a in allow if a["ipAddress"] is not None}
    return {e["event_id"]: (_host(e["event"]), _status(_host(e["event"]), entries)) for e in events}


def test_allowlist_check_and_attempts(spark, data_root):
    for folder in [f"{data_root}/sf0.001", f"{data_root}/sf0.01"]:
        want = _brute_force(folder)
        got = {r.event_id: (r.host, r.status) for r in jobs.allowlist_check(spark, folder).collect()}
        assert got == want
        counts = Counter(h for h, s in want.values() if s == "unlisted")
        for row in pq.read_table(f"{folder}/ip_attempts.parquet").to_pylist():
            counts[row["IPAddress"]] += row["Attempts"] or 0
            counts.setdefault(row["IPAddress"], 0)
        got = {r.IPAddress: r.Attempts for r in jobs.attempt_counter_merge(spark, folder).collect()}
        assert got == dict(counts)
        assert {r.IPAddress: r.Attempts for r in jobs.attempt_counter_stream(spark, folder).collect()} == got


def test_estimate_and_preview(spark, small_dir):
    est = jobs.duplicate_count_estimate(spark, small_dir).first()
    exact = jobs.duplicate_readings_delete(spark, small_dir).count()
    assert est.total == read_table(spark, small_dir, "readings").count()
    assert abs(est.distinct_estimate - exact) <= 0.02 * exact
    report = Counter(map(tuple, jobs.readings_report(spark, small_dir).collect()))
    preview = Counter(map(tuple, jobs.readings_preview(spark, small_dir, n=100).collect()))
    assert sum(preview.values()) == min(100, sum(report.values()))
    assert all(report[k] >= v for k, v in preview.items())


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bodies_are_parsed_without_a_shuffle(spark, small_dir):
    parsed = parse_deliveries(read_table(spark, small_dir, "deliveries"), LoadOptions())
    assert "Exchange" not in _plan(parsed)


def test_logon_events_are_not_shuffled(spark, small_dir):
    plan = _plan(jobs.allowlist_check(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_report_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.readings_report(spark, small_dir))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    readings_scan = [s for s in scans if "messageDate" in s]
    assert readings_scan and "readingID" not in readings_scan[0]
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_csv_dump_reads_back_filters(spark, small_dir):
    rows = jobs.measurement_csv_dump(spark, small_dir)
    assert rows.where(F.col("rawData").isNull()).count() == 0


def test_survivors_are_an_aggregation_not_a_window(spark, small_dir):
    from gatehouse.operators import maintenance

    plan = _plan(maintenance.surviving_readings(read_table(spark, small_dir, "readings")))
    assert "Window" not in plan and "Aggregate" in plan


def test_newest_first_sorts_by_range(spark, small_dir):
    plan = _plan(jobs.readings_newest_first(spark, small_dir))
    assert "rangepartitioning(messageDate" in plan


def test_pattern_lookup_against_loaded_members(spark, small_dir):
    given = {tuple(r) for r in jobs.pattern_name_lookup(spark, small_dir).collect()}
    loaded = {tuple(r) for r in jobs.pattern_name_lookup(spark, small_dir, against="loaded").collect()}
    assert given <= loaded
    # After the load every incoming name finds at least its own member.
    incoming = {(r.kind, r.incoming) for r in jobs.pattern_name_lookup(spark, small_dir, against="loaded").collect()}
    m = jobs.envelope_load(spark, small_dir)
    names = m.where(m.sensorName.isNotNull()).select("sensorName").distinct().collect()
    assert {("sensor", r.sensorName) for r in names} <= incoming


def test_hot_threshold_does_not_change_results(spark, small_dir):
    for job in [jobs.duplicate_readings_list, jobs.resent_body_detection, jobs.reporting_gaps]:
        a = sorted(map(tuple, job(spark, small_dir).collect()), key=str)
        b = sorted(map(tuple, job(spark, small_dir, hot_rows=1).collect()), key=str)
        assert a == b, job.__name__
