"""Ordered scans over long histories, none of which a single task reads whole.

A key's rows are cut by time into spans, and tasks order spans, not histories.
What a span must know of the ones before it, such as the last value or a
running total, is worked out from one row for each span and joined back.  A key
that holds a third of all rows is so spread over as many tasks as it has spans.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.functions.columns import epoch_seconds
from gatehouse.operators.joins import small_side
from gatehouse.options import BROADCAST_ROWS
from gatehouse.sources.tables import new_run_dir

SPAN_SECONDS = 86_400


def saved(df: DataFrame, name: str) -> DataFrame:
    """`df` written to the shared folder and read back, for results that several steps read."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _in_spans(rows: DataFrame, keys: Sequence[str], at: str, seconds: int) -> DataFrame:
    # Structs with the same null are equal, so null keys meet too.
    return rows.withColumn("_key", F.struct(*keys)).withColumn("_span", F.floor(epoch_seconds(F.col(at)) / seconds))


def _with_carried(rows: DataFrame, spans: DataFrame, carried: Column) -> DataFrame:
    """`rows` plus `_carried`, aggregated over the key's earlier rows of `spans`, which has one for each key and span."""
    earlier = Window.partitionBy("_key").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(small_side(spans.select("_key", "_span", carried.over(earlier).alias("_carried")), BROADCAST_ROWS), ["_key", "_span"])


def with_last(rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, out: str,
              *, seconds: int = SPAN_SECONDS) -> DataFrame:
    """`rows` plus `out`: the last non-null `value` among the key's earlier rows; null if there is none.

    `order`, which starts with a timestamp without time zone, must tell a key's rows apart.
    """
    spanned = _in_spans(rows, keys, order[0], seconds).withColumn("_value", value)
    ends = spanned.groupBy("_key", "_span").agg(
        F.max_by("_value", F.when(F.col("_value").isNotNull(), F.struct(*order))).alias("_end"))
    earlier = Window.partitionBy("_key", "_span").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    found = F.coalesce(F.last("_value", ignorenulls=True).over(earlier), F.col("_carried"))
    return _with_carried(spanned, ends, F.last("_end", ignorenulls=True)).select(*rows.columns, found.alias(out))


def with_total(rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, out: str,
               *, seconds: int = SPAN_SECONDS) -> DataFrame:
    """`rows` plus `out`: the sum of the whole number `value` over the key's rows up to this one.  See with_last."""
    spanned = _in_spans(rows, keys, order[0], seconds).withColumn("_value", value)
    sums = spanned.groupBy("_key", "_span").agg(F.sum("_value").alias("_sum"))
    here = Window.partitionBy("_key", "_span").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("_value").over(here) + F.coalesce("_carried", F.lit(0))
    return _with_carried(spanned, sums, F.sum("_sum")).select(*rows.columns, total.alias(out))


def scan_states(spans: DataFrame, keys: Sequence[str], start: Column, scan: Callable[[Column], Column]) -> DataFrame:
    """The result of scanning each key's spans in order, where a span starts in the state that the one before ends in.

    `spans` is a written table with one row for each key and `span`.  `scan`
    turns a span's first state, a struct column, into a struct of its last
    `state` and whatever else is found; the result has the keys, `span` and that struct as
    `result`.  All spans are first scanned from the state `start` at once; then,
    again at once, those whose true first state turns out to be another one, until
    none is.  The states of most scans soon forget where they began, so few rounds
    follow, and the result is what one scan from end to end would give.
    """
    columns = [*keys, "span"]
    done = saved(spans.withColumn("begun", start).select(*columns, "begun", scan(F.col("begun")).alias("result")), "scan")
    before = F.lag("result.state").over(Window.partitionBy(*keys).orderBy("span"))
    while True:
        due = done.withColumn("due", F.coalesce(before, start))
        late = saved(due.where(~F.col("due").eqNullSafe(F.col("begun"))).select(*columns, "due"), "scan")
        if not late.limit(1).count():
            return done.select(*columns, "result")
        again = spans.join(small_side(late, BROADCAST_ROWS), columns).select(*columns, F.col("due").alias("begun"), scan(F.col("due")).alias("result"))
        done = saved(done.join(small_side(late.select(*columns), BROADCAST_ROWS), columns, "left_anti").unionByName(again), "scan")
