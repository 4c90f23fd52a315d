"""Envelope parsing and validation: what is refused whole and what is flattened."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from gatehouse.operators import audit
from gatehouse.options import LoadOptions
from gatehouse.sources.envelopes import gateway_rows, parse_deliveries, rejects, sensor_message_rows
from tests.helpers import body, deliveries, gateway, message

AQ = "?g/m^3|PM1|PM2.5|PM10"

# Made-up alert payload: a notification of another shape, with neither envelope key.
ALERT = json.dumps({"subject": "Battery below 25%", "reading": "Battery: 12%", "deviceID": "7100003"})


def _reasons(spark, bodies):
    parsed = parse_deliveries(deliveries(spark, bodies), LoadOptions())
    got = {r.delivery_id: r.reason for r in rejects(parsed).collect()}
    return [got.get(i + 1) for i in range(len(bodies))]


def test_rejection_reasons(spark):
    # Made up for the test, including the deliberately broken bodies.
    bodies = [
        body([message()]),                                   # 1 good
        None,                                                # 2 null
        "   ",                                               # 3 blank
        body([message()])[:-20],                             # 4 truncated JSON
        "[1, 2]",                                            # 5 not an object
        ALERT,                                               # 6 no envelope keys
        json.dumps({"gatewayMessage": gateway()}),           # 7 no sensorMessages
        json.dumps({"gatewayMessage": gateway(), "sensorMessages": {"a": "b"}}),  # 8 not an array
        body([message(), message(rawData=None)]),            # 9 null packed field
        body([message(dataMessageGUID="msg-ea57f5d4")]),     # 10 bad GUID
        body([message(messageDate="yesterday")]),            # 11 bad date
        body([message(messageDate="2026-13-40 25:61:00")]),  # 12 out-of-range date
        body([message(messageDate="")]),                     # 13 blank date
        body([message(plotLabels=AQ, rawData="5%7c9")]),     # 14 short air-quality raw
        body([message(networkID="4412", rawData=None, dataMessageGUID="bad")]),  # 15 other network: accepted
        body([]),                                            # 16 empty list: accepted
        body([message(batteryLevel="12.5")]),                # 17 not an integer
        body([message(voltage="high")]),                     # 18 not a number
        json.dumps({"gatewayMessage": [gateway(), gateway(gatewayID="2")], "sensorMessages": [message()]}),  # 19 list
    ]
    reasons = _reasons(spark, bodies)
    accepted = {i + 1 for i, r in enumerate(reasons) if r is None}
    assert accepted == {1, 15, 16, 19}
    assert reasons[1] == "body is null" and reasons[2] == "body is blank"
    assert reasons[7] == "sensorMessages is not an array"


def test_messages_keep_text_exactly(spark):
    raw = ('{"gatewayMessage": {"gatewayID": "1"}, "sensorMessages": [{"sensorName": "  \\u00b5 Lab, \\"A\\" ",'
           ' "networkID": "58947", "extra": "dropped"}, {"sensorName": "x"}]}')
    parsed = parse_deliveries(deliveries(spark, [raw]), LoadOptions(network="none"))
    rows = sensor_message_rows(parsed).orderBy("msg_pos").collect()
    assert [r.msg_pos for r in rows] == [0, 1]
    assert rows[0].sensorName == '  µ Lab, "A" '
    assert rows[0].rawData is None and "extra" not in rows[0].asDict()


def test_gateway_object_or_list(spark):
    bodies = [body([message()]),
              json.dumps({"gatewayMessage": [gateway(gatewayID="a"), gateway(gatewayID="b")],
                          "sensorMessages": []})]
    parsed = parse_deliveries(deliveries(spark, bodies), LoadOptions())
    rows = gateway_rows(parsed).orderBy("delivery_id", "gw_pos").collect()
    assert [(r.delivery_id, r.gw_pos, r.gatewayID) for r in rows] == [(1, 0, "7100001"), (2, 0, "a"), (2, 1, "b")]


def test_gateway_count_check_and_lateness(spark):
    bodies = [body([message(messageDate="2026-04-25 20:10:00"), message(networkID="4412")],
                   gw=gateway(count="3", date="2026-04-25 20:40:00")),
              body([message()], gw=gateway(count="x"))]
    parsed = parse_deliveries(deliveries(spark, bodies), LoadOptions())
    checks = {r.delivery_id: (r.claimed, r.actual, r.matches) for r in audit.gateway_count_check(parsed).collect()}
    assert checks == {1: (3, 2, False), 2: (None, 1, None)}
    late = audit.message_lateness(parsed, "58947").where(F.col("delivery_id") == 1).collect()
    assert [(r.msg_pos, r.lag_seconds) for r in late] == [(0, 1800)]


def test_resent_bodies(spark):
    b = body([message()])
    bodies = [b, b, body([message(rawData="1")]), b + " ", None, "", b]
    for hot_rows in [1_000_000, 1]:
        out = audit.resent_bodies(deliveries(spark, bodies), hot_rows).orderBy("delivery_id").collect()
        assert [(r.delivery_id, r.first_delivery_id, r.copy_no) for r in out] == [(2, 1, 1), (7, 1, 2)]


def test_odd_list_items_do_not_void_a_delivery(spark):
    # Made-up bodies whose lists hold a bare string next to real items.
    raw = [json.dumps({"gatewayMessage": [gateway(), "x"], "sensorMessages": ["junk", message()]}),
           json.dumps({"gatewayMessage": gateway(), "sensorMessages": ["junk", message(dataMessageGUID="bad")]})]
    parsed = parse_deliveries(deliveries(spark, raw), LoadOptions())
    assert {r.delivery_id for r in rejects(parsed).collect()} == {2}
    rows = sensor_message_rows(parsed).orderBy("msg_pos").collect()
    assert [(r.msg_pos, r.sensorID) for r in rows] == [(0, None), (1, "1000001")]
    gws = gateway_rows(parsed).orderBy("gw_pos").collect()
    assert [(g.gw_pos, g.gatewayID) for g in gws] == [(0, "7100001"), (1, None)]


def test_gateway_daily_traffic(spark):
    bodies = [body([message(), message()]), body([message(dataMessageGUID="bad")]), None,
              json.dumps({"gatewayMessage": [gateway(gatewayID="g2")], "sensorMessages": []})]
    parsed = parse_deliveries(deliveries(spark, bodies), LoadOptions())
    got = {(r.gatewayID, r.deliveries, r.rejected, r.messages) for r in audit.gateway_daily_traffic(parsed).collect()}
    assert got == {("7100001", 2, 1, 2), (None, 1, 1, 0), ("g2", 1, 0, 0)}


def test_nearly_valid_bodies_are_refused(spark):
    """Made-up bodies that lenient parsers accept."""
    good = body([message()])
    bad = [good + " x", good + good, good + "," + good, good + "] x", good.replace('"', "'"),
           body([message(dataMessageGUID=message()["dataMessageGUID"] + "\n")]), body([message(messageDate="2026-04-25 20:37:31\n")]),
           body([message(voltage="2.9d")]), body([message(signalStrength="0x1p3")]), body([message(voltage="NaN")])]
    src = deliveries(spark, [good, f" {good}\n", body([message(voltage=" -2.9e1 ")]), *bad])
    refused = {r.delivery_id for r in rejects(parse_deliveries(src, LoadOptions())).collect()}
    assert refused == set(range(4, 4 + len(bad)))
