"""Properties over generated inputs: split row counts, clean-up laws, pivot aggregates."""

from __future__ import annotations

from datetime import datetime

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gatehouse.operators import clean, maintenance, reports
from gatehouse.schemas import WAREHOUSE
from tests.helpers import message, message_rows

TOKENS = st.text(alphabet="ab1.|,%27cC ", max_size=12)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.tuples(TOKENS, TOKENS, TOKENS, TOKENS, TOKENS), min_size=1, max_size=6))
def test_split_yields_longest_list(spark, packed):
    msgs = [message(rawData=a, dataValue=b, dataType=c, plotValues=d, plotLabels=e) for a, b, c, d, e in packed]
    out = clean.zip_explode(message_rows(spark, msgs))
    counts = {r.msg_pos: r.n for r in out.groupBy("msg_pos").agg(F.count(F.lit(1)).alias("n")).collect()}
    for pos, fields in enumerate(packed):
        lengths = [len(pd.Series([f]).str.split(r"%2c|\||%7c", regex=True)[0]) for f in fields]
        assert counts[pos] == max(lengths)
    assert out.where(F.col("rawData").isNull() | F.col("plotLabels").isNull()).count() == 0


READING = st.tuples(st.sampled_from(["r1", "r2", "r3", "r4"]), st.sampled_from(["g1", "g2"]),
                    st.sampled_from(["s1", "s2"]), st.sampled_from(["1", "1 ", "A", "a", " a"]))


@SETTINGS
@given(st.lists(READING, min_size=1, max_size=12))
def test_clean_up_laws(spark, rows):
    t0 = datetime(2026, 4, 1)
    readings = spark.createDataFrame(
        [(rid, guid, sensor, "d", "p", t0, raw, "v", "1") for rid, guid, sensor, raw in rows], WAREHOUSE["readings"])
    kept = maintenance.surviving_readings(readings)
    listed = maintenance.duplicate_readings(readings).drop("rownum")
    # Every input row is kept or listed, and running the clean-up twice changes nothing.
    assert sorted(map(tuple, kept.unionByName(listed).collect())) == sorted(map(tuple, readings.collect()))
    assert sorted(map(tuple, maintenance.surviving_readings(kept).collect())) == sorted(map(tuple, kept.collect()))
    assert maintenance.duplicate_readings(kept).count() == 0


def test_pivot_takes_the_callers_aggregate(spark):
    df = spark.createDataFrame([("s", "T", "C", "1"), ("s", "T", "C", "3"), ("s", "T", "C", "x")],
                               "sensorName string, dataType string, plotLabel string, plotValue string")

    @F.pandas_udf("double")
    def spread(v: pd.Series) -> float:
        return float(v.max() - v.min()) if v.notna().any() else None

    for agg, want in [("max", 3.0), (F.min, 1.0), (spread, 2.0)]:
        out = reports.pivot_table(df, ["plotValue"], ["sensorName"], ["dataType", "plotLabel"], [("T", "C")], agg)
        assert out.first()["plotValue__T__C"] == want


MESSAGE_FIELDS = st.fixed_dictionaries({
    "networkID": st.sampled_from(["58947", "4412", None, " 58947"]),
    "dataMessageGUID": st.sampled_from(["0f8fad5b-d9cb-469f-a165-70867728950e", "0F8FAD5B-D9CB-469F-A165-70867728950E",
                                        "msg-1234", None]),
    "messageDate": st.sampled_from(["2026-04-25 20:37:31", "2026-13-40 25:61:00", "yesterday", "", None]),
    "rawData": st.sampled_from(["19.5", None, "5%7c9", "5%7c9%7c2"]),
    "plotLabels": st.sampled_from(["Celsius", "?g/m^3|PM1|PM2.5|PM10", None]),
    "batteryLevel": st.sampled_from(["99", "9.5", None]),
    "voltage": st.sampled_from(["2.9", "NaN", "high", None]),
})


def _expected_reason(messages):
    """The acceptance rules restated in plain Python, first failing check first."""
    import re as regex
    from datetime import datetime as dt

    def bad_date(d):
        if d is None or not regex.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", d):
            return True
        try:
            dt.strptime(d, "%Y-%m-%d %H:%M:%S")
            return False
        except ValueError:
            return True

    def bad_int(v):
        return v is not None and not regex.fullmatch(r"\s*[+-]?\d+\s*", v)

    def bad_number(v):
        if v is None:
            return False
        try:
            float(v)
        except ValueError:
            return True
        return False

    on = [m for m in messages if m["networkID"] == "58947"]
    checks = [
        any(m["rawData"] is None or m["plotLabels"] is None for m in on),
        any(m["dataMessageGUID"] is None or not regex.fullmatch(
            r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}", m["dataMessageGUID"])
            for m in on),
        any(bad_date(m["messageDate"]) for m in on),
        any(bad_int(m["batteryLevel"]) for m in on),
        any(bad_number(m["voltage"]) for m in on),
        any(m["plotLabels"] == "?g/m^3|PM1|PM2.5|PM10" and m["rawData"] is not None
            and len(m["rawData"].split("%7c")) < 3 for m in on),
    ]
    return next((i for i, failed in enumerate(checks) if failed), None)


@SETTINGS
@given(st.lists(st.lists(MESSAGE_FIELDS, max_size=4), min_size=1, max_size=5))
def test_acceptance_matches_plain_rules(spark, envelopes):
    from gatehouse.options import LoadOptions
    from gatehouse.sources.envelopes import _message_checks, parse_deliveries, rejects
    from tests.helpers import body, deliveries

    texts = [body([message(**m) for m in msgs]) for msgs in envelopes]
    parsed = parse_deliveries(deliveries(spark, texts), LoadOptions())
    got = {r.delivery_id: r.reason for r in rejects(parsed).collect()}
    names = [text for text, _ in _message_checks(LoadOptions())]
    for i, msgs in enumerate(envelopes):
        want = _expected_reason(msgs)
        assert got.get(i + 1) == (None if want is None else names[want])


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)),
                min_size=1, max_size=8))
def test_csv_round_trip(spark, tmp_path_factory, values):
    from gatehouse.sources import csv as csv_io

    path = str(tmp_path_factory.mktemp("csv") / "dump")
    df = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "k string, v string")
    csv_io.append_csv(df, path)
    back = csv_io.read_csv_text(spark, path, ["k", "v"])
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


AQ_LABEL = "?g/m^3|PM1|PM2.5|PM10"


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["AV - a", "av-b", " AV", "Tem", "x AV", None]),
                          st.one_of(st.none(), st.text(alphabet="12%7c.", max_size=14)),
                          st.sampled_from([AQ_LABEL, "µg/m^3|PM1|PM2.5|PM10", "Celsius", None]),
                          st.sampled_from(["2|5|9", "", None]),
                          st.sampled_from(["Micrograms|Micrograms|Micrograms", "PPM|PPM", None])),
                min_size=1, max_size=6))
def test_trim_and_repair_match_plain_rules(spark, rows):
    msgs = [message(sensorName=n, rawData=r, plotLabels=lab, dataValue=v, dataType=t) for n, r, lab, v, t in rows]
    out = clean.air_quality_repair(clean.trailing_trim(message_rows(spark, msgs), ["av"]), [AQ_LABEL])
    got = {r.msg_pos: (r.rawData, r.dataValue, r.dataType) for r in out.collect()}
    for pos, (name, raw, label, value, dtype) in enumerate(rows):
        if name is not None and raw is not None and name.lower().startswith("av"):
            raw = raw[:-4] if len(raw) > 4 else ""
        if label == AQ_LABEL:
            value = None if value is None else "0|" + value
            if raw is not None:
                t = ("0%7c" + raw).split("%7c")
                raw = "%7c".join([t[0], t[3], t[1], t[2]]) if len(t) >= 4 else None
        if dtype == "Micrograms|Micrograms|Micrograms":
            dtype += "|Micrograms"
        assert got[pos] == (raw, value, dtype)
