"""Cleaning and splitting sensor messages.

Each step is a pure column expression, so the whole chain network filter ->
trailing trim -> air-quality repair -> split -> flag recode -> typing compiles
into one narrow, code-generated stage with the Parquet/JSON scan below it.
The expression builders take a field getter so the envelope validator can run
the same logic inside higher-order functions over a message array.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.columns import (
    parse_datetime, parse_double, parse_int, split_tokens, starts_with_any,
)
from gatehouse.options import AQ_DATA_TYPE, AQ_DATA_TYPE_REPAIRED, PACKED_DELIMITERS, LoadOptions
from gatehouse.schemas import PACKED_FIELDS

Getter = Callable[[str], Column]

AQ_RAW_DELIMITER = "%7c"


# -- expression builders -------------------------------------------------------

def trimmed_raw(get: Getter, prefixes: Iterable[str]) -> Column:
    """rawData without its last four characters when sensorName starts with a prefix."""
    raw = get("rawData")
    cut = F.when(F.length(raw) <= 4, F.lit("")).otherwise(raw.substr(F.lit(1), F.length(raw) - 4))
    return F.when(starts_with_any(get("sensorName"), prefixes), cut).otherwise(raw)


def aq_fires(get: Getter, labels: Iterable[str]) -> Column:
    labels = list(labels)
    if not labels:
        return F.lit(False)
    return F.coalesce(get("plotLabels").isin(labels), F.lit(False))


def aq_raw_tokens(raw: Column) -> Column:
    """Tokens of the padded air-quality rawData, split on the encoded pipe only."""
    return F.split(F.concat(F.lit("0" + AQ_RAW_DELIMITER), raw), AQ_RAW_DELIMITER, -1)


def aq_raw_too_short(raw: Column) -> Column:
    """True when an air-quality rawData has fewer than three tokens."""
    return F.coalesce(F.size(aq_raw_tokens(raw)) < 4, F.lit(False))


def aq_repaired_raw(raw: Column) -> Column:
    """Pad with a 0 token and reorder as 0, 3, 1, 2; null when too short."""
    t = aq_raw_tokens(raw)
    return F.when(
        F.size(t) >= 4,
        F.concat_ws(AQ_RAW_DELIMITER, F.get(t, 0), F.get(t, 3), F.get(t, 1), F.get(t, 2)),
    )


# -- operators on flat message rows ---------------------------------------------

def network_filter(df: DataFrame, network: str) -> DataFrame:
    """Keep rows whose networkID text equals `network` exactly."""
    return df.where(F.col("networkID") == F.lit(network))


def trailing_trim(df: DataFrame, prefixes: Iterable[str]) -> DataFrame:
    """Cut the four-character filler from rawData of the listed sensor families."""
    return df.withColumn("rawData", trimmed_raw(F.col, prefixes))


def air_quality_repair(df: DataFrame, labels: Iterable[str]) -> DataFrame:
    """Pad and reorder air-quality particulate tokens; widen the three-part type."""
    fires = aq_fires(F.col, labels)
    return (
        df.withColumn("dataValue", F.when(fires, F.concat(F.lit("0|"), F.col("dataValue")))
                      .otherwise(F.col("dataValue")))
        .withColumn("rawData", F.when(fires, aq_repaired_raw(F.col("rawData")))
                    .otherwise(F.col("rawData")))
        .withColumn("dataType", F.when(F.col("dataType") == AQ_DATA_TYPE, F.lit(AQ_DATA_TYPE_REPAIRED))
                    .otherwise(F.col("dataType")))
    )


def zip_explode(df: DataFrame, delimiters: Iterable[str] = PACKED_DELIMITERS) -> DataFrame:
    """One row per list position of the five packed fields, aligned by position.

    The row count is that of the longest list; shorter lists give '' at missing
    positions.  Adds token_pos (0-based).  Other columns are copied.
    """
    delimiters = tuple(delimiters)
    others = [c for c in df.columns if c not in PACKED_FIELDS]
    arrays = df.select(*others, *[split_tokens(F.col(c), delimiters).alias(c) for c in PACKED_FIELDS])
    exploded = arrays.select(
        *others, F.posexplode(F.arrays_zip(*[F.col(c) for c in PACKED_FIELDS])).alias("token_pos", "_tok"),
    )
    return exploded.select(
        *others, "token_pos",
        *[F.coalesce(F.col("_tok")[c], F.lit("")).alias(c) for c in PACKED_FIELDS],
    )


def pending_flag_recode(df: DataFrame) -> DataFrame:
    """'False' -> '0', 'True' -> '1'; anything else unchanged."""
    pc = F.col("pendingChange")
    return df.withColumn("pendingChange", F.when(pc == "False", F.lit("0"))
                         .when(pc == "True", F.lit("1")).otherwise(pc))


def clean_messages(df: DataFrame, options: LoadOptions) -> DataFrame:
    """network filter -> trailing trim -> air-quality repair -> split -> flag recode."""
    df = network_filter(df, options.network)
    df = trailing_trim(df, options.trim_prefixes)
    df = air_quality_repair(df, options.aq_labels)
    df = zip_explode(df, options.delimiters)
    return pending_flag_recode(df)


def typed_columns(options: LoadOptions) -> list[Column]:
    """Warehouse types and widths of a cleaned measurement row."""
    v, n = options.value_width, options.name_width
    pc = F.col("pendingChange")
    return [
        F.lower(F.col("dataMessageGUID")).alias("dataMessageGUID"),
        parse_datetime(F.col("messageDate")).alias("messageDate"),
        F.substring("rawData", 1, v).alias("rawData"),
        F.substring("dataValue", 1, v).alias("dataValue"),
        F.substring("plotValues", 1, v).alias("plotValue"),
        F.substring("dataType", 1, n).alias("dataType"),
        F.substring("plotLabels", 1, n).alias("plotLabel"),
        parse_int(F.col("applicationID")).alias("applicationID"),
        parse_int(F.col("networkID")).alias("networkID"),
        parse_int(F.col("batteryLevel")).alias("batteryLevel"),
        parse_double(F.col("signalStrength")).alias("signalStrength"),
        F.when(pc == "1", F.lit(True)).when(pc == "0", F.lit(False)).alias("pendingChange"),
        parse_double(F.col("voltage")).alias("voltage"),
    ]


def typed_projection(df: DataFrame, options: LoadOptions, keep: Iterable[str] = ()) -> DataFrame:
    """Convert cleaned text rows to warehouse types; `keep` columns pass through."""
    return df.select(*keep, *typed_columns(options))
