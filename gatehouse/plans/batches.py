"""Cutting landed deliveries into successive batches by arrival."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def arrival_cuts(deliveries: DataFrame, batches: int) -> list[tuple[datetime, int]]:
    """The (received_at, delivery_id) that end each batch but the last, for batches of about equal size.

    Times come from a quantile sketch; among deliveries that arrived at a cut's time, the ids are parted evenly.
    """
    micros = F.unix_micros(F.col("received_at").cast("timestamp"))
    shares = [i / batches for i in range(1, batches)]
    times = Counter(deliveries.agg(F.percentile_approx(micros, shares, 10_000)).first()[0] or []) if shares else {}
    cuts = []
    for time, n in sorted(times.items()):
        parts = F.percentile_approx("delivery_id", [k / (n + 1) for k in range(1, n + 1)], 10_000)
        received_at, ids = deliveries.where(micros == time).agg(F.min("received_at"), parts).first()
        cuts += [(received_at, i) for i in ids]
    return cuts


def arrived_between(deliveries: DataFrame, after: tuple[datetime, int] | None, until: tuple[datetime, int] | None) -> DataFrame:
    """Deliveries after one cut up to and with another; the times are literals, so Parquet files outside are skipped."""
    at, number = F.col("received_at"), F.col("delivery_id")
    if after:
        deliveries = deliveries.where((at >= F.lit(after[0])) & ((at > F.lit(after[0])) | (number > after[1])))
    if until:
        deliveries = deliveries.where((at <= F.lit(until[0])) & ((at < F.lit(until[0])) | (number <= until[1])))
    return deliveries
