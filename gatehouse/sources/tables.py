"""Reading tables and finding the shared working folder."""

from __future__ import annotations

import tempfile
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` kept as `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate tables and stream checkpoints.

    This is `spark.checkpoint.dir` as the session was configured, or else the
    folder given to setCheckpointDir.  A local session that has neither gets a
    fresh local folder; on a cluster that is an error, as executors would each
    write to a disk of their own.
    """
    sc = spark.sparkContext
    d = (sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
         or sc.getCheckpointDir())
    if not d:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        d = tempfile.mkdtemp(prefix="gatehouse-")
        spark.conf.set("spark.checkpoint.dir", d)
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/gatehouse/{job}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop's file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of a partition column, from the folder names `<column>=<value>` under `path`.

    This reads the listing only, as Spark's own partition discovery does.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    prefix = column + "="
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            out.append(unquote(name[len(prefix):]))
    return out


def delete_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder this library wrote in the same run."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def stream_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """Where a file stream finds the table `name`: (folder, file-name filter).

    A table kept as a folder of part files is streamed from that folder; a
    table kept as one file is streamed from its parent with a name filter.
    """
    path = table_path(data_dir, name)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return path, None
    return data_dir.rstrip("/"), f"{name}.parquet"
