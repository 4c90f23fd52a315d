"""Checks over landed envelopes: claimed counts, message lateness, re-sent bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.columns import parse_datetime
from gatehouse.operators.ranking import row_number_in_groups
from gatehouse.sources.envelopes import accepted, gateway_is_object, gateway_list


def gateway_count_check(parsed: DataFrame) -> DataFrame:
    """Each gateway row's claimed message count against the messages carried."""
    rows = accepted(parsed).select(
        "delivery_id", F.size("messages").alias("actual"),
        F.posexplode(gateway_list()).alias("gw_pos", "g"))
    claimed = F.col("g")["count"].try_cast("int")
    return rows.select("delivery_id", "gw_pos", claimed.alias("claimed"), "actual",
                       F.when(claimed.isNotNull(), claimed == F.col("actual")).alias("matches"))


def message_lateness(parsed: DataFrame, network: str) -> DataFrame:
    """How long before its gateway's timestamp each message on `network` was taken.

    Only deliveries whose gatewayMessage is a single object have one gateway
    date.  Nothing is dropped for being late.
    """
    gw = accepted(parsed).where(gateway_is_object()).select(
        "delivery_id", parse_datetime(F.get(gateway_list(), 0)["date"]).alias("gateway_date"),
        F.posexplode("messages").alias("msg_pos", "m"))
    on_net = gw.where(F.col("m")["networkID"] == F.lit(network))
    msg_date = parse_datetime(F.col("m")["messageDate"])
    return on_net.select(
        "delivery_id", "msg_pos", F.col("m")["dataMessageGUID"].alias("dataMessageGUID"),
        "gateway_date", msg_date.alias("message_date"),
        F.timestamp_diff("SECOND", msg_date, F.col("gateway_date")).alias("lag_seconds"))


def resent_bodies(deliveries: DataFrame, hot_rows: int = 1_000_000) -> DataFrame:
    """Deliveries whose body repeats an earlier one, byte for byte.

    Bodies are compared through a SHA-256 digest and their length, so the
    shuffle moves 40 bytes per delivery instead of the body text.  The first of
    a group is the earliest received_at, then the smallest delivery_id.  A body
    re-sent very many times is numbered across many tasks (operators.ranking).
    """
    digests = deliveries.where(F.col("body").isNotNull() & (F.trim(F.col("body")) != "")).select(
        "delivery_id", "received_at",
        F.sha2(F.col("body"), 256).alias("_digest"), F.length("body").alias("_len"))
    ranked = row_number_in_groups(digests, [F.col("_digest"), F.col("_len")], ["received_at", "delivery_id"],
                                  "copy_no", hot_rows=hot_rows)
    firsts = ranked.where(F.col("copy_no") == 1).select(
        "_digest", "_len", F.col("delivery_id").alias("first_delivery_id"))
    later = ranked.where(F.col("copy_no") > 1)
    return later.join(firsts, ["_digest", "_len"], "inner").select(
        "delivery_id", "first_delivery_id", (F.col("copy_no") - 1).cast("int").alias("copy_no"))


def gateway_daily_traffic(parsed: DataFrame) -> DataFrame:
    """Per gateway and day of arrival: deliveries, refused deliveries, messages carried.

    The gateway is the first gateway item's gatewayID (null when the body has
    none or cannot be read); messages count the sensor messages of accepted
    deliveries.  One aggregation with partial counts, so a gateway sending a
    third of all bodies costs one partial row per task.
    """
    rejected = F.col("reject_reason").isNotNull()
    return (parsed
            .select(F.get(gateway_list(), 0)["gatewayID"].alias("gatewayID"),
                    F.to_date("received_at").alias("day"), rejected.alias("_rejected"),
                    F.when(~rejected, F.size("messages")).alias("_messages"))
            .groupBy("gatewayID", "day")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.count_if(F.col("_rejected")).alias("rejected"),
                 F.coalesce(F.sum("_messages"), F.lit(0)).cast("long").alias("messages")))
