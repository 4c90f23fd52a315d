"""Fixed schemas of the envelope input and of the warehouse tables."""

from pyspark.sql import types as T

# The eleven text fields of a gateway header, in the order gateways send them.
GATEWAY_FIELDS = [
    "gatewayID", "gatewayName", "accountID", "networkID", "messageType", "power",
    "batteryLevel", "date", "count", "signalStrength", "pendingChange",
]

# The sixteen text fields of a sensor message, in the order gateways send them.
SENSOR_FIELDS = [
    "sensorID", "sensorName", "applicationID", "networkID", "dataMessageGUID", "state",
    "messageDate", "rawData", "dataType", "dataValue", "plotValues", "plotLabels",
    "batteryLevel", "signalStrength", "pendingChange", "voltage",
]

# The five sensor fields that pack several measurements into one delimited string.
PACKED_FIELDS = ["rawData", "dataValue", "dataType", "plotValues", "plotLabels"]

GATEWAY_STRUCT = T.StructType([T.StructField(f, T.StringType()) for f in GATEWAY_FIELDS])
SENSOR_STRUCT = T.StructType([T.StructField(f, T.StringType()) for f in SENSOR_FIELDS])

CORRUPT_COLUMN = "_corrupt_record"

# An envelope body.  gatewayMessage stays text because it may be an object or a
# list of objects; it is parsed a second time, as a list, when it is needed.
ENVELOPE_STRUCT = T.StructType([
    T.StructField("gatewayMessage", T.StringType()),
    T.StructField("sensorMessages", T.ArrayType(SENSOR_STRUCT)),
    T.StructField(CORRUPT_COLUMN, T.StringType()),
])

DELIVERIES = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])


def _struct(*cols):
    return T.StructType([T.StructField(n, t) for n, t in cols])


S, I, D, B, TS = T.StringType(), T.IntegerType(), T.DoubleType(), T.BooleanType(), T.TimestampNTZType()

WAREHOUSE = {
    "applications": _struct(("applicationID", I), ("applicationName", S)),
    "networks": _struct(("networkID", I), ("networkName", S)),
    "sensors": _struct(("sensorID", S), ("applicationID", I), ("networkID", I), ("sensorName", S)),
    "data_types": _struct(("dataTypeID", S), ("dataType", S)),
    "plot_labels": _struct(("plotLabelID", S), ("plotLabel", S)),
    "readings": _struct(
        ("readingID", S), ("dataMessageGUID", S), ("sensorID", S), ("dataTypeID", S),
        ("plotLabelID", S), ("messageDate", TS), ("rawData", S), ("dataValue", S), ("plotValue", S),
    ),
    "signal_status": _struct(("readingID", S), ("dataMessageGUID", S), ("signalStrength", D)),
    "battery_status": _struct(("readingID", S), ("dataMessageGUID", S), ("batteryLevel", I)),
    "pending_changes": _struct(("readingID", S), ("dataMessageGUID", S), ("pendingChange", B)),
    "sensor_voltage": _struct(("readingID", S), ("dataMessageGUID", S), ("voltage", D)),
    "rejects": _struct(("delivery_id", T.LongType()), ("reason", S)),
}

# Status tables and the value column each one carries.
STATUS_TABLES = {
    "signal_status": "signalStrength",
    "battery_status": "batteryLevel",
    "pending_changes": "pendingChange",
    "sensor_voltage": "voltage",
}

READING_KEY = ["readingID", "dataMessageGUID"]

# Columns of the readings report, the warehouse's main read query.
REPORT_COLUMNS = ["sensorName", "messageDate", "rawData", "dataValue", "dataType", "plotValue", "plotLabel"]

# One row per loaded measurement, as the load reports it.
LOADED_COLUMNS = [
    "delivery_id", "msg_pos", "token_pos", "dataMessageGUID", "sensorName", "messageDate",
    "dataType", "plotLabel", "rawData", "dataValue", "plotValue",
    "signalStrength", "batteryLevel", "pendingChange", "voltage",
]
