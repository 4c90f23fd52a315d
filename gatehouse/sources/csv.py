"""CSV dumps that round-trip text exactly.

Blank values are written quoted ("") and missing values unquoted, so reading
back tells '' from null; spaces are kept and quotes are doubled as in RFC 4180.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "emptyValue": '""',
    "nullValue": "",
    "encoding": "UTF-8",
}

# On read, a never-occurring null marker makes unquoted empty fields null and
# quoted empty fields ''.
READ_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "\u0000gatehouse:null\u0000",
    "emptyValue": "",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def append_csv(df: DataFrame, path: str) -> None:
    """Append `df` as CSV part files, each with a header, without touching earlier files."""
    df.write.mode("append").options(**WRITE_OPTIONS).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` as CSV part files, each with a header, in place of what an earlier attempt left there."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a CSV folder written by this module, every column as text."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path).select(*columns)


def export_partitioned(df: DataFrame, path: str, key: str) -> None:
    """Write one CSV output per value of `key`, replacing only the values present.

    Folder names carry the value after an underscore, so a blank value has a
    folder of its own too.  Rows are dealt out by `key`; adaptive execution
    splits a value with very many rows over as many tasks as its size asks for.
    """
    named = df.withColumn(key, F.concat(F.lit("_"), F.col(key)))
    (named.hint("rebalance", key).sortWithinPartitions(key)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .options(**WRITE_OPTIONS).partitionBy(key).csv(path))


def read_partitioned_text(spark: SparkSession, path: str, key: str, columns: Sequence[str]) -> DataFrame:
    """Read back a folder written by export_partitioned, the split value restored as text."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns if c != key]
                          + [T.StructField(key, T.StringType())])
    named = spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
    return named.withColumn(key, F.substring(key, 2, 2**31 - 1)).select(*columns)
