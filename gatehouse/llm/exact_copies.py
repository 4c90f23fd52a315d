"""Exact copies by sorting contents.

Texts, with A to Z in lower case, are range-partitioned and sorted: by their
first characters, then their digest, then the whole text.  Spark samples the
split points, and sorts with spilling.  Equal texts end up next to each other
and are compared in full; one document of each run stays.

A text with very many copies would fill one partition.  Such texts are counted
beforehand, by digest, and their copies sorted in several runs that share one
survivor.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def folded(text: Column) -> Column:
    """The text with A to Z in lower case and all else as it is; empty for null."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.length(text)  # then lower() changes A to Z alone, and is faster
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def mark_copies(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", run_rows: int = 1000,
                runs: int = 100_000) -> DataFrame:
    """Every row, as struct `row`, with its group of equal texts: keep_id, group_size, kept, text_sha256.

    The row with the largest id of each group is kept; of rows that repeat that
    id, one.  Null texts equal the empty text.  Null ids come last, and are kept
    only where a group has no other.  Copies of one text are split into runs of
    `run_rows` rows, or 1 / `runs` of all rows if that is more; so at most
    `runs` texts are split, and their list is small enough to broadcast.
    """
    most = max(run_rows, -(-docs.count() // runs))
    text = folded(F.col(text_col))
    many = (docs.select(F.sha2(text, 256).alias("many_sha"), F.col(id_col).alias("id"))
            .groupBy("many_sha").agg(F.count(F.lit(1)).alias("many"), F.max("id").alias("many_keep"))
            .where(F.col("many") > most))
    rows = (docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                        F.substring(text, 1, 16).alias("lead"), F.sha2(text, 256).alias("text_sha256"))
            .join(F.broadcast(many), F.col("text_sha256") == F.col("many_sha"), "left")
            .withColumn("run", F.coalesce(F.pmod(F.xxhash64(f"row.{id_col}"), F.ceil(F.col("many") / most)), F.lit(0))))
    place = ["lead", "text_sha256", "run"]
    ordered = rows.repartitionByRange(*place).withColumn("whole", folded(F.col(f"row.{text_col}")))
    same = Window.partitionBy(*place, "whole")
    by_id = same.orderBy(F.col(f"row.{id_col}").desc_nulls_last())
    is_many = F.col("many").isNotNull()
    return (ordered.select(
        "row", "text_sha256", "many", "many_keep",
        F.first(f"row.{id_col}").over(by_id).alias("first_id"),
        F.row_number().over(by_id).alias("place"),
        F.count(F.lit(1)).over(same).alias("n"))
        .select(
            "row",
            F.when(is_many, F.col("many_keep")).otherwise(F.col("first_id")).alias("keep_id"),
            F.when(is_many, F.col("many")).otherwise(F.col("n")).alias("group_size"),
            ((F.col("place") == 1) & (~is_many | F.col(f"row.{id_col}").eqNullSafe(F.col("many_keep")))).alias("kept"),
            "text_sha256"))
