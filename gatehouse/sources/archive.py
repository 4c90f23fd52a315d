"""Raw body archive: every landed delivery as JSON records, replayable by the load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatehouse.schemas import DELIVERIES


def write_archive(deliveries: DataFrame, path: str) -> None:
    """Write delivery_id, received_at and the body text exactly, nulls included."""
    (deliveries.select("delivery_id", "received_at", "body")
     .write.mode("append").option("ignoreNullFields", "false").json(path))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive back as landed deliveries."""
    return spark.read.schema(DELIVERIES).option("mode", "FAILFAST").json(path)
