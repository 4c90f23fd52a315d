"""Parsing landed webhook bodies into envelopes, and flattening them.

A landed delivery is (delivery_id, received_at, body).  The body is parsed once
with a fixed schema; validation runs on the parsed message array with
higher-order functions, so deciding whether a delivery is accepted needs no
shuffle no matter how many messages it carries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatehouse.functions.columns import is_uuid, not_int, not_number, parse_datetime
from gatehouse.operators.clean import aq_fires, aq_raw_too_short, trimmed_raw
from gatehouse.options import LoadOptions
from gatehouse.schemas import (
    CORRUPT_COLUMN, ENVELOPE_STRUCT, GATEWAY_FIELDS, GATEWAY_STRUCT, PACKED_FIELDS, SENSOR_FIELDS, SENSOR_STRUCT,
)

GATEWAY_LIST = T.ArrayType(GATEWAY_STRUCT)


def _message_checks(options: LoadOptions) -> list[tuple[str, callable]]:
    """Per-message rejection checks, in the order their reasons are reported."""

    def packed_null(m):
        cond = m["rawData"].isNull()
        for f in PACKED_FIELDS[1:]:
            cond = cond | m[f].isNull()
        return cond

    def bad_guid(m):
        return ~is_uuid(m["dataMessageGUID"])

    def bad_date(m):
        return parse_datetime(m["messageDate"]).isNull()

    def bad_int(m):
        return not_int(m["applicationID"]) | not_int(m["networkID"]) | not_int(m["batteryLevel"])

    def bad_number(m):
        return not_number(m["signalStrength"]) | not_number(m["voltage"])

    def aq_short(m):
        def get(field):
            return m[field]
        return aq_fires(get, options.aq_labels) & aq_raw_too_short(trimmed_raw(get, options.trim_prefixes))

    return [
        ("a packed field is null", packed_null),
        ("dataMessageGUID is not an 8-4-4-4-12 hexadecimal identifier", bad_guid),
        ("messageDate is not a valid yyyy-MM-dd HH:mm:ss", bad_date),
        ("applicationID, networkID or batteryLevel is not an integer", bad_int),
        ("signalStrength or voltage is not a number", bad_number),
        ("air-quality rawData has fewer than three tokens", aq_short),
    ]


def is_one_json_value(text: Column) -> Column:
    """Whether a text is one JSON value and nothing else; Spark's parser stops after the first value.

    In brackets, one value makes a list of one, and of two with another behind
    it.  Text that closes the bracket early fails one of the two.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    followed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]")))
    return F.coalesce((alone == 1) & (followed == 2), F.lit(False))


def rejection_reason(options: LoadOptions) -> Column:
    """Why a parsed delivery must be refused whole; null when it is accepted.

    Expects columns body, env (the typed parse), loose (the element-wise parse
    of bodies the typed parse could not read) and messages.
    """
    body, env, loose = F.col("body"), F.col("env"), F.col("loose")
    corrupt = env[CORRUPT_COLUMN].isNotNull()
    reason = (
        F.when(body.isNull(), F.lit("body is null"))
        .when(F.trim(body) == "", F.lit("body is blank"))
        .when(corrupt & loose["sensorMessages"].isNotNull()
              & ~F.ltrim(loose["sensorMessages"]).startswith("["),
              F.lit("sensorMessages is not an array"))
        .when(~is_one_json_value(body), F.lit("body is not a JSON object"))
        .when(env.isNull() | (corrupt & F.col("messages").isNull()), F.lit("body is not a JSON object"))
        .when(F.col("gateway_json").isNull(), F.lit("gatewayMessage is missing"))
        .when(F.col("messages").isNull(), F.lit("sensorMessages is missing or not an array"))
    )
    for text, check in _message_checks(options):
        reason = reason.when(F.exists("messages", _failing(check, options.network)), F.lit(text))
    return reason


def _failing(check, network: str):
    """A one-argument predicate: the message is on `network` and fails `check`."""

    def predicate(m):
        on_network = F.coalesce(m["networkID"] == F.lit(network), F.lit(False))
        return on_network & F.coalesce(check(m), F.lit(True))

    return predicate


def parse_deliveries(deliveries: DataFrame, options: LoadOptions) -> DataFrame:
    """Parse landed bodies and decide acceptance.

    Returns delivery_id, received_at, reject_reason (null when accepted),
    gateway_json (the gatewayMessage text) and messages (array of the sixteen
    sensor fields as text).  Bodies are parsed once with the typed schema; only
    the rare body that parse cannot read (say, a message list holding a bare
    string) is parsed again element by element.
    """
    env = F.from_json("body", ENVELOPE_STRUCT, {
        "columnNameOfCorruptRecord": CORRUPT_COLUMN, "mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    parsed = deliveries.select("delivery_id", "received_at", "body", env.alias("env"))
    corrupt = F.col("env")[CORRUPT_COLUMN].isNotNull()
    loose = F.when(corrupt, F.from_json("body", "gatewayMessage string, sensorMessages string",
                                          {"allowSingleQuotes": "false"}))
    parsed = parsed.withColumn("loose", loose)
    loose_list = F.from_json(F.col("loose")["sensorMessages"], "array<string>")
    parsed = parsed.select(
        "delivery_id", "received_at", "body", "env", "loose",
        F.when(~corrupt, F.col("env")["sensorMessages"])
        .otherwise(F.transform(loose_list, lambda m: F.from_json(m, SENSOR_STRUCT))).alias("messages"),
        F.when(~corrupt, F.col("env")["gatewayMessage"]).otherwise(F.col("loose")["gatewayMessage"])
        .alias("gateway_json"),
    )
    return parsed.select(
        "delivery_id", "received_at",
        rejection_reason(options).alias("reject_reason"),
        "gateway_json",
        "messages",
    )


def rejects(parsed: DataFrame) -> DataFrame:
    """delivery_id and reason of every refused delivery."""
    return parsed.where(F.col("reject_reason").isNotNull()).select(
        "delivery_id", F.col("reject_reason").alias("reason"))


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reject_reason").isNull())


def sensor_message_rows(parsed: DataFrame) -> DataFrame:
    """One row per sensor message of accepted deliveries, all networks, as text."""
    return accepted(parsed).select(
        "delivery_id", F.posexplode("messages").alias("msg_pos", "m"),
    ).select("delivery_id", "msg_pos", *[F.col("m")[f].alias(f) for f in SENSOR_FIELDS])


def gateway_list() -> Column:
    """The gateway header as a list: an object gives one item, a list its items.

    List items are parsed one by one, so an item that is not an object gives a
    row of nulls instead of voiding the whole list.
    """
    text = F.col("gateway_json")
    items = F.transform(F.from_json(text, "array<string>"), lambda g: F.from_json(g, GATEWAY_STRUCT))
    return F.when(F.ltrim(text).startswith("["), items).otherwise(F.from_json(text, GATEWAY_LIST))


def gateway_is_object() -> Column:
    return F.ltrim(F.col("gateway_json")).startswith("{")


def gateway_rows(parsed: DataFrame) -> DataFrame:
    """One row per gateway item of accepted deliveries (gw_pos 0-based), as text."""
    return accepted(parsed).select(
        "delivery_id", F.posexplode(gateway_list()).alias("gw_pos", "g"),
    ).select("delivery_id", "gw_pos", *[F.col("g")[f].alias(f) for f in GATEWAY_FIELDS])
