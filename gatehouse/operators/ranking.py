"""Row numbers within groups that stay balanced when one group is huge.

`row_number() OVER (PARTITION BY g ORDER BY o)` sends each group to one task,
so a group holding a third of all rows makes one task do a third of the work.
Here groups above a size threshold are found first (an aggregation with
partial counts).  Ordinary groups use the window.  Hot groups are sorted
globally by (g, o): range partitioning splits a hot group over many tasks.
Each task numbers its rows; a row's number is its position in its task's run
of the group plus the rows of the group in earlier tasks, taken from a small
table of per-(group, task) counts.  Everything stays in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.operators.joins import small_side
from gatehouse.options import BROADCAST_ROWS
from gatehouse.sources.tables import shared_dir


def row_number_in_groups(
    df: DataFrame,
    groups: Sequence[Column],
    order: Sequence[str],
    out: str = "rownum",
    *,
    hot_rows: int = 1_000_000,
    max_broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """`df` plus `out`: 1, 2, ... by `order` within each group of `groups`.

    Rows equal in every `order` column are numbered in any order among
    themselves, as with the window function.
    """
    gcols = [f"_g{i}" for i in range(len(groups))]
    keyed = df.select("*", *[g.alias(c) for g, c in zip(groups, gcols)])
    hot = (keyed.groupBy(*gcols).agg(F.count(F.lit(1)).alias("_n"))
           .where(F.col("_n") > hot_rows).select(*gcols))
    w = Window.partitionBy(*gcols).orderBy(*order)
    cols = [*df.columns, out]
    # At most (rows / hot_rows) groups can be hot; counting them (up to the
    # broadcast limit) both proves the bound and skips the hot path when none is.
    n_hot = hot.limit(max_broadcast_rows + 1).count()
    if n_hot == 0:
        return keyed.withColumn(out, F.row_number().over(w)).select(*cols)
    hot = F.broadcast(hot) if n_hot <= max_broadcast_rows else hot

    ordinary = keyed.join(hot, gcols, "left_anti").withColumn(out, F.row_number().over(w))

    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    tagged = (keyed.join(hot, gcols, "left_semi").orderBy(*gcols, *order)
              .select("*", F.spark_partition_id().alias("_pid"),
                      F.monotonically_increasing_id().alias("_mid")))
    tagged = tagged.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    # The numbering must be read identically by both uses below: checkpoint it.
    tagged = tagged.checkpoint(eager=True)
    spans = tagged.groupBy(*gcols, "_pid").agg(F.count(F.lit(1)).alias("_c"), F.min("_local").alias("_first"))
    before = Window.partitionBy(*gcols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_before", F.coalesce(F.sum("_c").over(before), F.lit(0)))
    numbered = tagged.join(small_side(spans.select(*gcols, "_pid", "_before", "_first"), max_broadcast_rows),
                           [*gcols, "_pid"], "inner")
    hot_ranked = numbered.withColumn(
        out, (F.col("_before") + F.col("_local") - F.col("_first") + 1).cast("int"))

    return ordinary.select(*cols).unionByName(hot_ranked.select(*cols))
