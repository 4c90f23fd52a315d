"""The sensor warehouse as Parquet tables with load-level commits.

A warehouse has an optional read-only seed (tables already loaded elsewhere,
`<seed_dir>/<table>.parquet`) and a root folder it writes to.  Every write of a
load goes to `<root>/<table>/load_id=<id>/` and replaces that folder, also when
there is nothing to write, so a retried load leaves nothing of its earlier attempt.
A load becomes visible when its id is written to `<root>/_commits`, after all
of its tables: readers see seed rows plus rows of committed loads only, so a
delivery is seen whole or not at all.  Parquet has no multi-table
transactions; this commit log is the smallest convention that gives them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatehouse.plans.parallel import row_counts, run_concurrently
from gatehouse.schemas import WAREHOUSE
from gatehouse.sources.tables import delete_path, partition_values, path_exists, read_table, table_path

SEEDED = ["sensors", "data_types", "plot_labels", "readings",
          "signal_status", "battery_status", "pending_changes", "sensor_voltage"]

# Internal tables of the load: its ledger of processed deliveries and the log of
# loaded measurements.  (Staging copies that cut lineage inside one load live
# under <root>/_staging and are removed when the load ends.)
INTERNAL = {
    "_deliveries": T.StructType([T.StructField("delivery_id", T.LongType()),
                                 T.StructField("accepted", T.BooleanType())]),
    "measurement_log": T.StructType([
        T.StructField("delivery_id", T.LongType()), T.StructField("msg_pos", T.IntegerType()),
        T.StructField("token_pos", T.IntegerType()), T.StructField("readingID", T.StringType()),
        T.StructField("dataMessageGUID", T.StringType()), T.StructField("sensorID", T.StringType()),
        T.StructField("dataTypeID", T.StringType()), T.StructField("plotLabelID", T.StringType()),
        T.StructField("sensorName", T.StringType()), T.StructField("messageDate", T.TimestampNTZType()),
        T.StructField("dataType", T.StringType()), T.StructField("plotLabel", T.StringType()),
        T.StructField("rawData", T.StringType()), T.StructField("dataValue", T.StringType()),
        T.StructField("plotValue", T.StringType()), T.StructField("signalStrength", T.DoubleType()),
        T.StructField("batteryLevel", T.IntegerType()), T.StructField("pendingChange", T.BooleanType()),
        T.StructField("voltage", T.DoubleType()), T.StructField("applicationID", T.IntegerType()),
        T.StructField("networkID", T.IntegerType()),
    ]),
}

LOAD_ID = "load_id"


class Warehouse:
    """Tables of one warehouse: seed rows plus committed loads under `root`.

    `seeds` names the tables of `seed_dir` that the warehouse starts from.
    """

    def __init__(self, spark: SparkSession, root: str, seed_dir: str | None = None, seeds: Iterable[str] = SEEDED):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed_dir = seed_dir
        self.seeds = frozenset(seeds)
        self._staged: set[str] = set()

    # -- layout ---------------------------------------------------------------
    def schema(self, name: str) -> T.StructType:
        return WAREHOUSE[name] if name in WAREHOUSE else INTERNAL[name]

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def load_path(self, name: str, load_id: str) -> str:
        return f"{self.path(name)}/{LOAD_ID}={load_id}"

    def staging_path(self, name: str, load_id: str) -> str:
        return f"{self.root}/_staging/{name}/{LOAD_ID}={load_id}"

    def empty(self, name: str) -> DataFrame:
        return self.spark.createDataFrame([], self.schema(name))

    # -- reading --------------------------------------------------------------
    def committed_loads(self) -> list[str]:
        """Ids of committed loads: the partition names of the commit log."""
        return partition_values(self.spark, self.path("_commits"), LOAD_ID)

    def _seed(self, name: str) -> DataFrame | None:
        if self.seed_dir is None:
            return None
        cols = self.schema(name).fieldNames()
        if name in self.seeds and path_exists(self.spark, table_path(self.seed_dir, name)):
            return read_table(self.spark, self.seed_dir, name).select(*cols)
        if name in ("networks", "applications"):
            # The code tables start as the codes the seeded sensors use.
            code = "networkID" if name == "networks" else "applicationID"
            sensors = self._seed("sensors")
            if sensors is not None:
                return sensors.select(code).distinct().select(
                    code, F.lit(None).cast("string").alias(cols[1]))
        return None

    def appended(self, name: str, loads: Iterable[str] | None = None) -> DataFrame | None:
        """Rows appended by committed loads, plus those of `loads` if given."""
        path = self.path(name)
        if not path_exists(self.spark, path):
            return None
        visible = sorted(set(self.committed_loads()) | set(loads or []))
        if not visible:
            return None
        schema = T.StructType(self.schema(name).fields + [T.StructField(LOAD_ID, T.StringType())])
        # A filter on the partition column: uncommitted partitions are pruned
        # from the file listing and never scanned.
        df = self.spark.read.schema(schema).parquet(path)
        return df.where(F.col(LOAD_ID).isin(visible)).drop(LOAD_ID)

    def table(self, name: str, loads: Iterable[str] | None = None) -> DataFrame:
        """The table as readers see it: seed rows plus committed (and listed) loads."""
        parts = [p for p in (self._seed(name), self.appended(name, loads)) if p is not None]
        if not parts:
            return self.empty(name)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def of_load(self, name: str, load_id: str) -> DataFrame:
        """Only the rows one load wrote to a table (committed or not)."""
        path = self.load_path(name, load_id)
        if not path_exists(self.spark, path):
            return self.empty(name)
        return self.spark.read.schema(self.schema(name)).parquet(path)

    # -- writing --------------------------------------------------------------
    def append(self, name: str, df: DataFrame, load_id: str) -> None:
        """Write `df` as the load's partition of a table, replacing an earlier attempt."""
        df.select(*self.schema(name).fieldNames()).write.mode("overwrite").parquet(self.load_path(name, load_id))

    def stage(self, name: str, df: DataFrame, load_id: str) -> DataFrame:
        """Write an intermediate result of a load and read it back, cutting lineage."""
        path = self.staging_path(name, load_id)
        df.write.mode("overwrite").parquet(path)
        self._staged.add(path)
        return self.spark.read.parquet(path)

    def drop_staging(self) -> None:
        """Remove the intermediate results this object staged (and nothing else)."""
        for path in sorted(self._staged):
            delete_path(self.spark, path)
        self._staged.clear()

    def commit(self, load_id: str) -> None:
        """Make a load visible.  Written last, after every table of the load."""
        (self.spark.range(1).select(F.current_timestamp().alias("committed_at"))
         .coalesce(1).write.mode("overwrite").parquet(self.load_path("_commits", load_id)))

    def counts(self, names: Iterable[str]) -> dict[str, int]:
        """Row counts of tables as readers see them, in one job."""
        return row_counts({n: self.table(n) for n in names})

    def snapshot(self, root: str) -> "Warehouse":
        """Copy every table as readers see it into a new warehouse at `root`, as one load.

        Seed rows and all committed loads become a single committed partition
        per table, so a warehouse fed by a long-running stream can be folded
        into one whose readers list one load instead of thousands.  The source
        is left as it is.
        """
        names = [*WAREHOUSE, *INTERNAL]
        return Warehouse(self.spark, root).write_tables({n: self.table(n) for n in names})

    def write_tables(self, tables: dict[str, DataFrame]) -> "Warehouse":
        """Write whole tables (after a delete or re-key) as one committed load of a new warehouse.

        The tables are written by concurrent jobs, then committed together.
        """
        run_concurrently(*[(lambda n=n, df=df: self.append(n, df, "rewrite")) for n, df in tables.items()])
        self.commit("rewrite")
        return self
