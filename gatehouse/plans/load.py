"""The envelope load: landed bodies in, a consistent warehouse out.

One load is a fixed sequence of bulk writes, each a single Spark job:

1. drop deliveries a committed load already processed (anti-join on the ledger);
2. parse every body once and stage the parsed envelopes;
3. quarantine refused deliveries in `rejects`;
4. flatten, clean and split the accepted messages and stage the measurement rows;
5. append unseen networks, applications, sensors, data types and plot labels;
6. attach surrogate keys and write the measurement log;
7. append readings, the four status tables and the ledger of processed
   deliveries, and optionally dump measurements and gateways as CSV;
8. commit the load;
9. remove the load's own staging copies.

Every step is deterministic (hashed identifiers) and replaces what an earlier attempt wrote,
so re-running a failed load with the same load id converges to the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.functions.columns import hashed_uuid
from gatehouse.operators.clean import clean_messages, typed_columns
from gatehouse.operators.dimensions import (
    CODES, NAMED_DIMENSIONS, attach_keys, batch_names, register_codes, register_members,
)
from gatehouse.operators.joins import small_side
from gatehouse.options import LoadOptions
from gatehouse.plans.parallel import run_concurrently
from gatehouse.plans.warehouse import Warehouse
from gatehouse.schemas import LOADED_COLUMNS, SENSOR_FIELDS, STATUS_TABLES, WAREHOUSE
from gatehouse.sources import csv as csv_io
from gatehouse.sources.envelopes import gateway_rows, parse_deliveries, rejects, sensor_message_rows

MEASUREMENT_KEY = ["delivery_id", "msg_pos", "token_pos"]


def measurement_rows(parsed: DataFrame, options: LoadOptions) -> DataFrame:
    """Cleaned, split measurement rows of accepted deliveries, as untyped text."""
    rows = clean_messages(sensor_message_rows(parsed), options)
    return rows.select(*MEASUREMENT_KEY, *SENSOR_FIELDS)


def typed_measurements(rows: DataFrame, options: LoadOptions) -> DataFrame:
    """Measurement rows in warehouse types, keyed, with the untruncated sensor name."""
    return rows.select(*MEASUREMENT_KEY, "sensorID", "sensorName", *typed_columns(options))


@dataclass
class LoadResult:
    warehouse: Warehouse
    load_id: str

    def measurements(self) -> DataFrame:
        """One row per measurement this load added, with member spellings."""
        return self.warehouse.of_load("measurement_log", self.load_id).select(*LOADED_COLUMNS)


def unprocessed(warehouse: Warehouse, deliveries: DataFrame, options: LoadOptions) -> DataFrame:
    """Deliveries that no committed load of `warehouse` has processed.

    The ledger holds one row per delivery ever processed, which at scale is far
    too large to broadcast and far smaller than the bodies, which must never be
    shuffled.  Only the ledger rows inside the batch's delivery_id range can
    match, so the ledger is cut to that range (pruned by Parquet statistics)
    and broadcast when the cut is small, as it is for a stream of new arrivals.
    """
    ledger = warehouse.appended("_deliveries")
    if ledger is None:
        return deliveries
    bounds = deliveries.agg(F.min("delivery_id").alias("lo"), F.max("delivery_id").alias("hi")).first()
    if bounds["lo"] is None:
        return deliveries
    done = ledger.where(F.col("delivery_id").between(bounds["lo"], bounds["hi"])).select("delivery_id")
    return deliveries.join(small_side(done, options.max_broadcast_rows), "delivery_id", "left_anti")


def load_deliveries(
    spark: SparkSession,
    warehouse: Warehouse,
    deliveries: DataFrame,
    load_id: str,
    options: LoadOptions = LoadOptions(),
    csv_dir: str | None = None,
) -> LoadResult:
    """Load landed deliveries (delivery_id, received_at, body) into `warehouse`.

    `load_id` names this load's partitions.  Give each batch its own id; running
    again with the same id is a retry, which replaces what the failed attempt
    wrote, or does nothing if that load was committed.  The CSV dumps go to a
    folder of the load below `csv_dir`, before the commit.
    """
    if load_id in warehouse.committed_loads():
        return LoadResult(warehouse, load_id)
    todo = unprocessed(warehouse, deliveries.select("delivery_id", "received_at", "body"), options)
    parsed = warehouse.stage("parsed", parse_deliveries(todo, options), load_id)

    staged: dict[str, DataFrame] = {}
    run_concurrently(
        lambda: warehouse.append("rejects", rejects(parsed), load_id),
        lambda: staged.update(rows=warehouse.stage("measurements", measurement_rows(parsed, options), load_id)),
    )
    rows = staged["rows"]
    typed = typed_measurements(rows, options)

    # The batch's distinct names, taken from the measurements once.  Their numbers
    # bound every lookup below and decide broadcast or shuffle.
    names = warehouse.stage("names", batch_names(typed), load_id)
    sizes = {r["dimension"]: r["count"] for r in names.groupBy("dimension").count().collect()}
    names_small = {t: sizes.get(t, 0) <= options.max_broadcast_rows for t in NAMED_DIMENSIONS}
    run_concurrently(
        *[(lambda t=t: warehouse.append(t, register_members(names, warehouse.table(t), t, names_small[t]), load_id))
          for t in NAMED_DIMENSIONS],
        *[(lambda t=t: warehouse.append(t, register_codes(names, warehouse.table(t), t), load_id)) for t in CODES],
    )

    dims = {t: warehouse.table(t, [load_id]) for t in NAMED_DIMENSIONS}
    keyed = attach_keys(typed, names, dims, options, names_small).withColumn(
        "readingID", hashed_uuid("readings", F.col("delivery_id"), F.col("msg_pos"), F.col("token_pos")))
    warehouse.append("measurement_log", keyed, load_id)
    log = warehouse.of_load("measurement_log", load_id)

    dumps = []
    if csv_dir is not None:
        gateways = gateway_rows(parsed).drop("delivery_id", "gw_pos")
        dumps = [lambda: csv_io.write_csv(rows.select(*SENSOR_FIELDS), f"{csv_dir}/sensorData/load_id={load_id}"),
                 lambda: csv_io.write_csv(gateways, f"{csv_dir}/gatewayData/load_id={load_id}")]
    run_concurrently(
        lambda: warehouse.append("readings", log.select(*WAREHOUSE["readings"].fieldNames()), load_id),
        *[(lambda t=t, v=v: warehouse.append(t, log.select("readingID", "dataMessageGUID", v), load_id))
          for t, v in STATUS_TABLES.items()],
        lambda: warehouse.append("_deliveries", parsed.select(
            "delivery_id", F.col("reject_reason").isNull().alias("accepted")), load_id),
        *dumps,
    )
    warehouse.commit(load_id)
    warehouse.drop_staging()
    return LoadResult(warehouse, load_id)
