"""Mixing sources to target weights with weighted sampling.

Every document gets an exponential key divided by its quality weight, so taking
documents in key order is weighted sampling without replacement (Efraimidis and
Spirakis).  A source that must give more words than it has is taken whole once
or more; the remaining fraction is the first documents by key whose words add
up to it.  The running sum has two levels: a source is cut into about as many
slices of the key range as a slice has documents, so neither a task nor the
table of slices ever holds a whole large source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.operators.joins import small_side
from gatehouse.sources.tables import new_run_dir


def word_count(text: Column) -> Column:
    """Number of stretches without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def text_quality(text: Column) -> Column:
    """From 1 for text of digits, marks and symbols only to 2 for letters and white space only; 1 for null or empty."""
    odd = F.length(F.regexp_replace(text, r"[\p{L}\s]+", ""))
    return F.coalesce(F.lit(2.0) - odd / F.nullif(F.length(text), F.lit(0)), F.lit(1.0))


def source_targets(sources: DataFrame, weights: Sequence[float], budget: float, most: float) -> DataFrame:
    """`sources` (source, source_size, ...) plus `no`, its place, and `target`, the words that it should give.

    The sources, in code-point order with null last, have the weights in turn
    and share `budget` times all words by weight.  None gives more than `most`
    times its own words; what it can't give goes to the others by weight.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(x)) for x in weights]), (F.col("no") - 1) % len(weights) + 1)
    full = F.col("source_size") * F.lit(float(most))
    # Sources fill up in order of full / weight.  The level at which words are dealt per unit of weight
    # follows once those that are full before it are set aside.
    filling = Window.orderBy(F.col("full") / F.col("weight"), F.col("source").asc_nulls_last())
    rest = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = Window.partitionBy(F.lit(1))
    level = ((F.sum("source_size").over(all_rows) * budget - F.coalesce(F.sum("full").over(before), F.lit(0.0)))
             / F.sum("weight").over(rest))
    return (sources.withColumn("no", F.row_number().over(named)).withColumn("weight", weight).withColumn("full", full).withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("full"), F.col("level"))).over(all_rows))
            .withColumn("target", F.least(F.col("full"), F.coalesce(F.col("level") * F.col("weight"), F.col("full"))))
            .drop("weight", "full", "level"))


def mix_sources(docs: DataFrame, *, weights: Sequence[float] = (5, 2, 1), budget: float = 1.5, most: float = 2.0,
                seed: int = 17, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often the mix takes each document: its id, size, source_size, target and `times`, one row per input row.

    Sizes are words.  `weights`, `budget` and `most` are those of
    `source_targets`.  The same input gives the same mix.  A null text has no
    words; documents without words are taken as often as their source is taken
    whole.  A null source is a source of its own.  Rows with equal id get equal
    keys and are taken next to each other; other columns are ignored.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "mix")
    text = F.col(text_col)
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    (docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(text).alias("size"),
                 (-F.log(u) / text_quality(text)).alias("key"))
     .write.parquet(path))
    sized = spark.read.parquet(path)

    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    sources = (source_targets(sources, weights, budget, most)
               .withColumn("whole", F.floor(F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0)) + 1e-9))
               .withColumn("part", F.col("target") - F.col("whole") * F.col("source_size"))
               .withColumn("slices", F.ceil(F.sqrt("n")))
               .withColumnRenamed("source", "its_source"))
    # 1 - exp(-key) rises with the key and is spread almost evenly over 0 to 1.
    rows = (sized.join(small_side(sources, 100_000), F.col("source").eqNullSafe(F.col("its_source")))
            .withColumn("slice", F.floor((1 - F.exp(-F.col("key"))) * F.col("slices"))))
    by_slice = ["no", "slice"]
    slices = rows.groupBy(*by_slice).agg(F.sum("size").alias("slice_size"))
    running = F.sum("slice_size").over(Window.partitionBy("no").orderBy("slice"))
    slices = slices.select(*by_slice, (running - F.col("slice_size")).alias("earlier"))
    within = Window.partitionBy(*by_slice).orderBy("key", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = rows.withColumn("before", F.sum("size").over(within) - F.col("size"))
    # A document is in the part if that brings the sum nearer to it.
    taken = (F.col("earlier") + F.col("before") + F.col("size") / 2 < F.col("part")).cast("long")
    return (summed.join(slices, by_slice)
            .select(F.col("id").alias(id_col), "size", "source_size", "target", (F.col("whole") + taken).alias("times")))
