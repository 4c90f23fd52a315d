"""Continuous envelope load.

Deliveries landing as Parquet files in a folder are read as a file stream;
each micro-batch runs the same bulk load as the batch job, as one load of the
warehouse named after the stream's checkpoint and the batch id.  Exactly-once follows from three facts:
Spark re-runs an unfinished micro-batch with the same id and the same files;
a load with the same id overwrites its own partitions; and deliveries already
recorded by a committed load are skipped.  There is no watermark: late
messages are loaded like any other.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gatehouse.options import LoadOptions
from gatehouse.plans.load import load_deliveries
from gatehouse.plans.warehouse import Warehouse
from gatehouse.schemas import DELIVERIES


def stream_load_prefix(name: str, checkpoint: str) -> str:
    """Load ids of a stream: its name and a digest of its checkpoint location.

    A restart on the same checkpoint re-runs a batch under the same load id (so
    it overwrites its own partial output); a stream started on a new
    checkpoint, whose batch ids start again at 0, can never reuse the load ids
    of earlier streams.
    """
    return f"{name}-{hashlib.sha1(checkpoint.rstrip('/').encode()).hexdigest()[:12]}"


def envelope_stream(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse,
    checkpoint: str,
    *,
    name: str = "stream",
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    options: LoadOptions = LoadOptions(),
    csv_dir: str | None = None,
) -> StreamingQuery:
    """Start loading deliveries that land in `source_dir` into `warehouse`."""
    reader = spark.readStream.schema(DELIVERIES)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)

    prefix = stream_load_prefix(name, checkpoint)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        load_deliveries(spark, warehouse, batch, f"{prefix}-{batch_id:010d}", options, csv_dir)

    writer = stream.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
