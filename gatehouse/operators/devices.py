"""Devices behind the warehouse's sensor names, and the alerts that gateways send about them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.columns import parse_datetime
from gatehouse.operators.sequences import saved, with_last, with_total
from gatehouse.sources.envelopes import is_one_json_value

ALERT_TEXTS = ["subject", "reading", "rule", "originalReading", "acknowledgeURL", "parentAccount", "deviceID", "name", "networkID",
               "network", "accountID", "accountNumber", "companyName"]
ALERT_TIMES = {"alerted_at": ("date", "time"), "read_at": ("readingDate", "readingTime"),
               "original_read_at": ("originalReadingDate", "originalReadingTime")}


def device_messages(messages: DataFrame, network: str) -> DataFrame:
    """deviceID, sensorName, messageDate and dataMessageGUID of one network's messages that name a device and a sensor."""
    return messages.where((F.col("networkID") == network) & F.col("sensorID").isNotNull() & F.col("sensorName").isNotNull()).select(
        F.col("sensorID").alias("deviceID"), "sensorName", parse_datetime(F.col("messageDate")).alias("messageDate"),
        F.lower("dataMessageGUID").alias("dataMessageGUID"))


def name_history(messages: DataFrame) -> DataFrame:
    """When each device carried which name: its longest runs of messages under one name, ignoring case.

    Messages sent again count once.  Names of one time are taken in alphabetical order.
    """
    order = ["messageDate", "name", "dataMessageGUID"]
    rows = saved(messages.groupBy("deviceID", "messageDate", F.lower("sensorName").alias("name"), "dataMessageGUID")
                 .agg(F.min("sensorName").alias("sensorName")), "device-names")
    rows = saved(with_last(rows, ["deviceID"], order, F.col("name"), "before"), "device-names")
    begins = F.when(F.col("before").eqNullSafe(F.col("name")), 0).otherwise(1)
    return (with_total(rows, ["deviceID"], order, begins, "period").groupBy("deviceID", "period")
            .agg(F.min("sensorName").alias("sensorName"), F.min("messageDate").alias("started"), F.max("messageDate").alias("ended"),
                 F.count_distinct("dataMessageGUID").alias("messages")))


def _minute(date: Column, time: Column) -> Column:
    """A date such as 2022-4-28 and a time such as 9:05 as a timestamp; null if either is missing or invalid."""
    fits = date.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z") & time.rlike(r"^[0-9]{1,2}:[0-9]{2}\z")
    return F.when(fits, F.concat(date, F.lit(" "), time, F.lit(":00")).try_cast("timestamp_ntz"))


def alert_rows(deliveries: DataFrame) -> DataFrame:
    """The deliveries that are alerts: JSON objects with a rule, but without gateway and sensor messages."""
    fields = [*ALERT_TEXTS, *[f for pair in ALERT_TIMES.values() for f in pair], "gatewayMessage", "sensorMessages"]
    alert = F.from_json("body", ", ".join(f"`{f}` string" for f in fields), {"allowSingleQuotes": "false"})
    rows = deliveries.where(F.col("body").rlike(r"^\s*\{") & is_one_json_value(F.col("body"))).select("delivery_id", alert.alias("a"))
    rows = rows.where("a.rule is not null and a.gatewayMessage is null and a.sensorMessages is null").select("delivery_id", "a.*")
    return rows.select("delivery_id", *[_minute(F.col(d), F.col(t)).alias(c) for c, (d, t) in ALERT_TIMES.items()], *ALERT_TEXTS)
