"""Builders of made-up envelopes and deliveries for tests."""

from __future__ import annotations

import json
from datetime import datetime

from gatehouse.schemas import DELIVERIES, SENSOR_FIELDS


def message(**fields) -> dict:
    """A sensor message on network 58947 with a valid GUID and date; override any field."""
    base = {
        "sensorID": "1000001", "sensorName": "Tem - Z01 - South - 1000001", "applicationID": "3102",
        "networkID": "58947", "dataMessageGUID": "0f8fad5b-d9cb-469f-a165-70867728950e", "state": "0",
        "messageDate": "2026-04-25 20:37:31", "rawData": "19.5", "dataType": "TemperatureData",
        "dataValue": "19.5", "plotValues": "19.5", "plotLabels": "Celsius", "batteryLevel": "99",
        "signalStrength": "91", "pendingChange": "False", "voltage": "2.91",
    }
    base.update(fields)
    return {k: v for k, v in base.items() if v is not ...}


def gateway(**fields) -> dict:
    base = {"gatewayID": "7100001", "gatewayName": "Gateway Atrium - 7100001", "accountID": "40512",
            "networkID": "58947", "messageType": "0", "power": "0", "batteryLevel": "101",
            "date": "2026-04-25 20:40:49", "count": "1", "signalStrength": "0", "pendingChange": "False"}
    base.update(fields)
    return base


def body(messages, gw=None) -> str:
    return json.dumps({"gatewayMessage": gw if gw is not None else gateway(count=str(len(messages))),
                       "sensorMessages": messages})


def deliveries(spark, bodies, start_id: int = 1):
    """A deliveries frame from a list of body texts (or None), ids from start_id."""
    rows = [(start_id + i, datetime(2026, 4, 1, 0, 0, i % 60), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, DELIVERIES)


def message_rows(spark, messages, delivery_id: int = 1):
    """Flat sensor message rows (delivery_id, msg_pos and the sixteen fields)."""
    rows = [(delivery_id, i, *[m.get(f) for f in SENSOR_FIELDS]) for i, m in enumerate(messages)]
    schema = "delivery_id long, msg_pos int, " + ", ".join(f"{f} string" for f in SENSOR_FIELDS)
    return spark.createDataFrame(rows, schema)
