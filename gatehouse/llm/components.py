"""Connected groups of a graph whose links are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_groups(links: DataFrame, folder: str) -> DataFrame:
    """(node, group_id) for every node of `links` (a, b): the smallest node that it is connected to.

    Each round gives a node the smallest group of its neighbours and then that
    group's own group, so chains shorten quickly.  Rounds are written below
    `folder`, a shared folder, and read back; no link or group passes through
    the driver.
    """
    spark = links.sparkSession
    both = links.select("a", "b").union(links.select("b", "a")).toDF("node", "other").where("node != other")
    groups = both.groupBy("node").agg(F.least("node", F.min("other")).alias("group_id"))
    number = 0
    while True:
        path = f"{folder}/groups-{number}"
        groups.write.parquet(path)
        now = spark.read.parquet(path)
        if number and not now.where("changed").limit(1).count():
            return now.select("node", "group_id")
        now = now.select("node", "group_id")
        near = (both.join(now.select(F.col("node").alias("other"), "group_id"), "other")
                .groupBy("node").agg(F.min("group_id").alias("near")))
        joined = now.join(near, "node").select("node", "group_id", F.least("group_id", "near").alias("least"))
        groups = (joined.join(now.select(F.col("node").alias("least"), F.col("group_id").alias("beyond")), "least")
                  .select("node", F.least("least", "beyond").alias("new"), "group_id")
                  .select("node", F.col("new").alias("group_id"), (F.col("new") != F.col("group_id")).alias("changed")))
        number += 1
