"""Read queries over the warehouse: the readings report, its orderings, the
wide pivot and the device-health report."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.columns import parse_double
from gatehouse.operators.joins import lookup_join
from gatehouse.options import BROADCAST_ROWS
from gatehouse.schemas import READING_KEY, REPORT_COLUMNS, STATUS_TABLES, WAREHOUSE


def readings_report(
    readings: DataFrame, sensors: DataFrame, data_types: DataFrame, plot_labels: DataFrame,
    *, max_broadcast_rows: int = BROADCAST_ROWS, salt_buckets: int = 16,
) -> DataFrame:
    """Readings with their sensor name, data type and plot label (inner joins).

    The three dimensions join as lookups: broadcast when their size is checked
    to be small, otherwise a salted shuffle so one hot sensor does not make one
    hot task.  Only the seven report columns are read from readings.
    """
    r = readings.select("sensorID", "dataTypeID", "plotLabelID", "messageDate",
                        "rawData", "dataValue", "plotValue", "readingID", "dataMessageGUID")
    dims = [(sensors.select("sensorID", "sensorName"), "sensorID"),
            (data_types.select("dataTypeID", "dataType"), "dataTypeID"),
            (plot_labels.select("plotLabelID", "plotLabel"), "plotLabelID")]
    for dim, key in dims:
        r = lookup_join(r, dim, key, "inner", max_broadcast_rows=max_broadcast_rows,
                        salt_buckets=salt_buckets, salt_columns=READING_KEY)
    return r.select(*REPORT_COLUMNS)


def newest_first(report: DataFrame) -> DataFrame:
    """The report ordered by messageDate descending (a range-partitioned sort)."""
    return report.orderBy(F.col("messageDate").desc())


def preview(report: DataFrame, n: int = 1000) -> DataFrame:
    """Any n rows of the report, in no particular order."""
    return report.limit(n)


def sorted_by_column(report: DataFrame, column: str = "sensorName") -> DataFrame:
    """The report ascending on one column, nulls last."""
    return report.orderBy(F.col(column).asc_nulls_last())


def _pivot_name(parts: Sequence[str]) -> str:
    return "__".join(re.sub(r"[^A-Za-z0-9_]", "_", str(p)) for p in parts)


AGGREGATES: dict[str, Callable[[Column], Column]] = {
    "sum": F.sum, "min": F.min, "max": F.max, "avg": F.avg, "mean": F.avg, "count": F.count,
}


def pivot_table(
    df: DataFrame,
    values: Sequence[str],
    index: Sequence[str],
    columns: Sequence[str],
    keys: Sequence[Sequence[str]],
    agg: str | Callable[[Column], Column] = "sum",
) -> DataFrame:
    """Long to wide: one row per index value, one column per (value, pivot key).

    Rows with a null index or pivot column are dropped.  Values are read as
    numbers; texts that are not numbers are ignored.  The requested pivot keys
    are given explicitly, so no job is spent discovering them and every
    requested column exists even when it is entirely null.  Columns are named
    `<value>__<key1>__<key2>` with other punctuation replaced by '_'.  This is a
    single aggregation with map-side partial sums, so a hot index value costs
    one partial row per task.
    """
    fn = AGGREGATES[agg] if isinstance(agg, str) else agg
    kept = df
    for c in [*index, *columns]:
        kept = kept.where(F.col(c).isNotNull())
    outputs, names = [], set()
    for v in values:
        number = parse_double(F.col(v))
        for key in keys:
            name = _pivot_name([v, *key])
            if name in names:
                raise ValueError(f"pivot column name {name!r} is produced twice")
            names.add(name)
            cond = F.lit(True)
            for c, k in zip(columns, key):
                cond = cond & (F.col(c) == F.lit(k))
            outputs.append(fn(F.when(cond, number)).alias(name))
    return kept.groupBy(*index).agg(*outputs)


DEFAULT_PIVOT_PAIRS = [("TemperatureData", "Celsius"), ("Micrograms", "PM2.5"), ("PPM", "Instantaneous")]


def measurement_pivot(report: DataFrame, pairs: Sequence[tuple[str, str]] = DEFAULT_PIVOT_PAIRS,
                      value: str = "plotValue") -> DataFrame:
    """Plot values summed per sensor for chosen (data type, plot label) pairs."""
    return pivot_table(report, [value], ["sensorName"], ["dataType", "plotLabel"], pairs, "sum")


def reading_status_report(readings: DataFrame, status: dict[str, DataFrame]) -> DataFrame:
    """Each reading with the largest non-null value of each status table.

    The four status tables are stacked and reduced in one aggregation by the
    reading key, then joined once to readings: two shuffles in place of eight.
    Status rows that match no reading drop out in the join.
    """
    types = {v: WAREHOUSE[t][v].dataType for t, v in STATUS_TABLES.items()}
    values = list(types)
    stacked = None
    for table, value in STATUS_TABLES.items():
        part = status[table].select(
            *READING_KEY,
            *[(F.col(v) if v == value else F.lit(None)).cast(types[v]).alias(v) for v in values])
        stacked = part if stacked is None else stacked.unionByName(part)
    health = stacked.groupBy(*READING_KEY).agg(*[F.max(v).alias(v) for v in values])
    return (readings.select(*READING_KEY, "sensorID", "messageDate")
            .join(health, READING_KEY, "left")
            .select(*READING_KEY, "sensorID", "messageDate", *values))
