"""Continuous count of logon attempts from unlisted addresses.

The attempts table is kept in versions: micro-batch n classifies its events
against the allow-list, adds their counts to version n - 1 and writes the whole
table as version n.  A retried batch replaces its own version, made from the
same one before it, so no event is counted twice.  The table has one row per
address, which is small next to the events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gatehouse.operators.access import allowlist_status, merge_attempts, unlisted_counts
from gatehouse.sources.tables import partition_values

LOGON_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("event", T.StringType()),
])

ATTEMPTS = T.StructType([T.StructField("IPAddress", T.StringType()), T.StructField("Attempts", T.LongType())])


def attempt_counter_stream(
    spark: SparkSession,
    source_dir: str,
    allowlist: DataFrame,
    prior: DataFrame,
    attempts_dir: str,
    checkpoint: str,
    *,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start counting unlisted logons that land in `source_dir`.

    `prior` is the attempts table before the first batch; `attempts_dir` keeps
    the versions and belongs to this stream's checkpoint.
    """
    reader = spark.readStream.schema(LOGON_EVENTS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    events = reader.parquet(source_dir)

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        counts = unlisted_counts(allowlist_status(batch, allowlist))
        before = current_attempts(spark, prior, attempts_dir, before=batch_id)
        merge_attempts(before, counts).write.mode("overwrite").parquet(f"{attempts_dir}/version={batch_id}")

    writer = events.writeStream.foreachBatch(count_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_attempts(spark: SparkSession, prior: DataFrame, attempts_dir: str, before: int | None = None) -> DataFrame:
    """The latest version of the attempts table (or the latest before a batch); `prior`, merged, if there is none."""
    versions = [int(v) for v in partition_values(spark, attempts_dir, "version")]
    versions = [v for v in versions if before is None or v < before]
    if not versions:
        return merge_attempts(prior, prior.limit(0))
    return spark.read.schema(ATTEMPTS).parquet(f"{attempts_dir}/version={max(versions)}")
