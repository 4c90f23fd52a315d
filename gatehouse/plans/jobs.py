"""Named jobs over a folder of tables (`<data_dir>/<table>.parquet`).

Each job takes (spark, data_dir) plus keyword parameters with production
defaults, reads the tables it needs and returns a DataFrame.  Jobs that write
(loads, dumps, deletes) write under a fresh folder inside the cluster's shared
folder (`spark.checkpoint.dir`) and return what they wrote, read back.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.operators import access, activity, audit, clean, devices, health, history, maintenance, reports, series
from gatehouse.operators.dimensions import NAMED_DIMENSIONS, pattern_lookup
from gatehouse.operators.joins import small_side
from gatehouse.options import BROADCAST_ROWS, DEFAULT_AQ_LABELS, LoadOptions
from gatehouse.plans import ddl
from gatehouse.plans.batches import arrival_cuts, arrived_between
from gatehouse.plans.load import LoadResult, load_deliveries
from gatehouse.plans.load import measurement_rows as clean_measurement_rows
from gatehouse.plans.parallel import row_counts
from gatehouse.plans.warehouse import Warehouse
from gatehouse.schemas import GATEWAY_FIELDS, LOADED_COLUMNS, SENSOR_FIELDS, STATUS_TABLES, WAREHOUSE
from gatehouse.sources import archive, csv as csv_io
from gatehouse.sources.envelopes import gateway_rows as flatten_gateways
from gatehouse.sources.envelopes import parse_deliveries, rejects
from gatehouse.sources.envelopes import sensor_message_rows as flatten_messages
from gatehouse.sources.tables import new_run_dir, read_table, stream_source
from gatehouse.streaming.attempts import attempt_counter_stream as start_attempt_stream
from gatehouse.streaming.attempts import current_attempts
from gatehouse.streaming.ingest import envelope_stream
from gatehouse.streaming.silence import open_alerts, silence_watch

LOADED_TABLES = ["sensors", "data_types", "plot_labels", "networks", "applications", "readings", *STATUS_TABLES, "rejects"]
WAREHOUSE_TABLES = ["sensors", "data_types", "plot_labels", "readings", *STATUS_TABLES]


# -- shared steps -------------------------------------------------------------

def _options(network: str = "58947", prefixes: Sequence[str] = ("av",),
             aq_labels: Sequence[str] = DEFAULT_AQ_LABELS) -> LoadOptions:
    return LoadOptions(network=network, trim_prefixes=tuple(prefixes), aq_labels=tuple(aq_labels))


def _parsed(spark: SparkSession, data_dir: str, options: LoadOptions) -> DataFrame:
    return parse_deliveries(read_table(spark, data_dir, "deliveries"), options)


def _tables(spark: SparkSession, data_dir: str, names: Sequence[str] = WAREHOUSE_TABLES) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n).select(*WAREHOUSE[n].fieldNames()) for n in names}


def _report(tables: dict[str, DataFrame]) -> DataFrame:
    return reports.readings_report(tables["readings"], tables["sensors"], tables["data_types"],
                                   tables["plot_labels"])


def _load(spark: SparkSession, data_dir: str, job: str, options: LoadOptions | None = None,
          csv: bool = False) -> LoadResult:
    """Load all deliveries into a new warehouse seeded with the given tables."""
    run = new_run_dir(spark, job)
    wh = Warehouse(spark, f"{run}/warehouse", seed_dir=data_dir)
    return load_deliveries(spark, wh, read_table(spark, data_dir, "deliveries"), "load-0001",
                           options or _options(), csv_dir=f"{run}/csv" if csv else None)


# -- envelopes and cleaning -------------------------------------------------------

def sensor_message_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message of every accepted delivery as its sixteen text fields."""
    return flatten_messages(_parsed(spark, data_dir, _options()))


def gateway_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gateway header item of every accepted delivery as text."""
    return flatten_gateways(_parsed(spark, data_dir, _options()))


def envelope_rejects(spark: SparkSession, data_dir: str, network: str = "58947", prefixes: Sequence[str] = ("av",),
                     aq_labels: Sequence[str] = DEFAULT_AQ_LABELS) -> DataFrame:
    """Deliveries refused whole, with the reason; written to a rejects table."""
    run = new_run_dir(spark, "envelope_rejects")
    wh = Warehouse(spark, f"{run}/warehouse")
    wh.append("rejects", rejects(_parsed(spark, data_dir, _options(network, prefixes, aq_labels))), "load-0001")
    wh.commit("load-0001")
    return wh.table("rejects")


def network_filter(spark: SparkSession, data_dir: str, network: str = "58947") -> DataFrame:
    """Messages of one network, by exact text match."""
    rows = clean.network_filter(sensor_message_rows(spark, data_dir), network)
    return rows.select("delivery_id", "msg_pos", "networkID")


def trailing_trim(spark: SparkSession, data_dir: str, prefixes: Sequence[str] = ("av",)) -> DataFrame:
    """rawData without the trailing filler for the configured sensor families."""
    rows = clean.trailing_trim(sensor_message_rows(spark, data_dir), prefixes)
    return rows.select("delivery_id", "msg_pos", "sensorName", "rawData")


def air_quality_repair(spark: SparkSession, data_dir: str, labels: Sequence[str] = DEFAULT_AQ_LABELS,
                       prefixes: Sequence[str] = ("av",)) -> DataFrame:
    """Air-quality messages padded, reordered and widened."""
    rows = clean.trailing_trim(sensor_message_rows(spark, data_dir), prefixes)
    rows = clean.air_quality_repair(rows, labels)
    return rows.select("delivery_id", "msg_pos", "rawData", "dataValue", "dataType", "plotLabels")


def _split_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    o = _options()
    rows = clean.network_filter(sensor_message_rows(spark, data_dir), o.network)
    rows = clean.air_quality_repair(clean.trailing_trim(rows, o.trim_prefixes), o.aq_labels)
    return clean.zip_explode(rows, o.delimiters)


def zip_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five packed fields split into aligned measurement rows."""
    return _split_messages(spark, data_dir).select(
        "delivery_id", "msg_pos", "token_pos", "rawData", "dataValue", "dataType", "plotValues", "plotLabels")


def pending_flag_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pending-change flag of measurement rows as '1'/'0'."""
    rows = clean.pending_flag_recode(_split_messages(spark, data_dir))
    return rows.select("delivery_id", "msg_pos", "token_pos", "pendingChange")


def measurement_rows(spark: SparkSession, data_dir: str, network: str = "58947", prefixes: Sequence[str] = ("av",),
                     aq_labels: Sequence[str] = DEFAULT_AQ_LABELS) -> DataFrame:
    """Cleaned, split measurement rows in text form."""
    options = _options(network, prefixes, aq_labels)
    return clean_measurement_rows(_parsed(spark, data_dir, options), options)


def typed_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurement rows in warehouse types and widths."""
    o = _options()
    rows = clean_measurement_rows(_parsed(spark, data_dir, o), o)
    typed = clean.typed_projection(rows, o, keep=["delivery_id", "msg_pos", "token_pos"])
    return typed.select("delivery_id", "msg_pos", "token_pos", "dataMessageGUID", "messageDate", "rawData",
                        "dataValue", "plotValue", "dataType", "plotLabel", "applicationID", "networkID",
                        "batteryLevel", "signalStrength", "pendingChange", "voltage")


def gateway_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claimed against carried message counts per gateway row."""
    return audit.gateway_count_check(_parsed(spark, data_dir, _options()))


def message_lateness(spark: SparkSession, data_dir: str, network: str = "58947") -> DataFrame:
    """Seconds between each message and its gateway's timestamp."""
    return audit.message_lateness(_parsed(spark, data_dir, _options(network)), network)


def resent_body_detection(spark: SparkSession, data_dir: str, hot_rows: int = 1_000_000) -> DataFrame:
    """Deliveries that repeat an earlier body byte for byte.

    hot_rows: a body re-sent more often than this is numbered across tasks.
    """
    return audit.resent_bodies(read_table(spark, data_dir, "deliveries"), hot_rows)


def gateway_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries, refusals and messages per gateway and day of arrival."""
    return audit.gateway_daily_traffic(_parsed(spark, data_dir, _options()))


def device_name_history(spark: SparkSession, data_dir: str, network: str = "58947") -> DataFrame:
    """When each device carried which sensor name."""
    return devices.name_history(devices.device_messages(sensor_message_rows(spark, data_dir), network)).select(
        "deviceID", "period", "sensorName", "started", "ended", "messages")


def alert_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alerts among the deliveries, appended to an alert table and read back."""
    path = f"{new_run_dir(spark, 'alert_notifications')}/alerts"
    devices.alert_rows(read_table(spark, data_dir, "deliveries")).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def silent_sensors_stream(spark: SparkSession, data_dir: str, max_silence_hours: float = 24) -> DataFrame:
    """Devices without a message for max_silence_hours, watched by a stream over deliveries, stopped and restarted once."""
    run = new_run_dir(spark, "silent_sensors_stream")
    source, name_filter = stream_source(spark, data_dir, "deliveries")
    for _ in range(2):
        q = silence_watch(spark, source, f"{run}/watch", f"{run}/checkpoint", file_glob=name_filter, max_silence=timedelta(hours=max_silence_hours))
        q.awaitTermination()
    return open_alerts(spark, f"{run}/watch")


# -- loads --------------------------------------------------------------------------

def envelope_load(spark: SparkSession, data_dir: str, network: str = "58947", prefixes: Sequence[str] = ("av",),
                  aq_labels: Sequence[str] = DEFAULT_AQ_LABELS) -> DataFrame:
    """Load every delivery into the warehouse (with CSV dumps); one row per measurement."""
    options = _options(network, prefixes, aq_labels)
    return _load(spark, data_dir, "envelope_load", options, csv=True).measurements()


def register_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors the load added."""
    r = _load(spark, data_dir, "register_sensors")
    return r.warehouse.of_load("sensors", r.load_id).select("sensorID", "sensorName", "applicationID", "networkID")


def register_data_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data types the load added."""
    r = _load(spark, data_dir, "register_data_types")
    return r.warehouse.of_load("data_types", r.load_id)


def register_plot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plot labels the load added."""
    r = _load(spark, data_dir, "register_plot_labels")
    return r.warehouse.of_load("plot_labels", r.load_id)


def register_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Networks the load added."""
    r = _load(spark, data_dir, "register_networks")
    return r.warehouse.of_load("networks", r.load_id)


def register_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications the load added."""
    r = _load(spark, data_dir, "register_applications")
    return r.warehouse.of_load("applications", r.load_id)


def surrogate_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse identifiers attached to each loaded measurement."""
    r = _load(spark, data_dir, "surrogate_key_lookup")
    return r.warehouse.of_load("measurement_log", r.load_id).select(
        "delivery_id", "msg_pos", "token_pos", "sensorID", "dataTypeID", "plotLabelID")


def status_rows_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four status values written for each new reading."""
    r = _load(spark, data_dir, "status_rows_load")
    return r.warehouse.of_load("measurement_log", r.load_id).select(
        "delivery_id", "msg_pos", "token_pos", "readingID", "dataMessageGUID",
        "signalStrength", "batteryLevel", "pendingChange", "voltage")


def pattern_name_lookup(spark: SparkSession, data_dir: str, against: str = "given") -> DataFrame:
    """Loaded names read as LIKE patterns against the stored dimension names.

    against="given" matches the dimension tables as given (before the load);
    against="loaded" matches the dimensions after the load added its members.
    """
    if against not in ("given", "loaded"):
        raise ValueError("against must be 'given' or 'loaded'")
    result = _load(spark, data_dir, "pattern_name_lookup")
    loaded = result.measurements()
    names = ["sensors", "data_types", "plot_labels"]
    tables = _tables(spark, data_dir, names) if against == "given" else \
        {n: result.warehouse.table(n) for n in names}
    incoming = None
    stored = None
    for kind, table, name, ident in [("sensor", "sensors", "sensorName", "sensorID"),
                                     ("data_type", "data_types", "dataType", "dataTypeID"),
                                     ("plot_label", "plot_labels", "plotLabel", "plotLabelID")]:
        inc = loaded.where(F.col(name).isNotNull()).select(F.lit(kind).alias("kind"), F.col(name).alias("incoming"))
        sto = tables[table].where(F.col(name).isNotNull()).select(
            F.lit(kind).alias("kind"), F.col(ident).alias("stored_id"), F.col(name).alias("stored_name"))
        incoming = inc if incoming is None else incoming.unionByName(inc)
        stored = sto if stored is None else stored.unionByName(sto)
    return pattern_lookup(incoming.distinct(), stored)


def _load_in_batches(spark: SparkSession, data_dir: str, job: str, batches: int) -> Warehouse:
    """A new warehouse that all deliveries are loaded into, in successive batches by arrival."""
    wh = Warehouse(spark, f"{new_run_dir(spark, job)}/warehouse", data_dir, NAMED_DIMENSIONS)
    deliveries = read_table(spark, data_dir, "deliveries")
    cuts = arrival_cuts(deliveries, batches)
    for b, (low, high) in enumerate(zip([None, *cuts], [*cuts, None])):
        load_deliveries(spark, wh, arrived_between(deliveries, low, high), f"batch-{b:04d}", _options())
    return wh


def incremental_load_batches(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Deliveries loaded in successive batches by arrival; equals one load of all."""
    return _load_in_batches(spark, data_dir, "incremental_load_batches", batches).table("measurement_log").select(*LOADED_COLUMNS)


def warehouse_snapshot(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """A warehouse of several loads folded into one of a single load, and both compared table by table."""
    wh = _load_in_batches(spark, data_dir, "warehouse_snapshot", batches)
    new = wh.snapshot(f"{new_run_dir(spark, 'warehouse_snapshot')}/folded")
    compared = None
    for name in LOADED_TABLES:
        sides = [w.table(name).select(F.struct("*").alias("row"), F.lit(n).alias("old"), F.lit(1 - n).alias("new"))
                 for w, n in ((wh, 1), (new, 0))]
        rows = sides[0].unionByName(sides[1]).groupBy("row").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
        total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
        row = rows.agg(total(F.col("old")).alias("rows_source"), total(F.col("new")).alias("rows_snapshot"),
                       total(F.abs(F.col("old") - F.col("new"))).alias("rows_differing")).select(F.lit(name).alias("table_name"), "*")
        compared = row if compared is None else compared.unionByName(row)
    return compared


def envelope_stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load run as a file stream over the deliveries table, stopped and restarted once."""
    run = new_run_dir(spark, "envelope_stream_load")
    wh = Warehouse(spark, f"{run}/warehouse", seed_dir=data_dir)
    source, name_filter = stream_source(spark, data_dir, "deliveries")
    for _ in range(2):
        q = envelope_stream(spark, source, wh, f"{run}/checkpoint", file_glob=name_filter)
        q.awaitTermination()
    return wh.table("measurement_log").select(*LOADED_COLUMNS)


def reload_same_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table counts after loading all deliveries once and again; they must agree."""
    wh = Warehouse(spark, f"{new_run_dir(spark, 'reload_same_deliveries')}/warehouse", data_dir, NAMED_DIMENSIONS)
    deliveries = read_table(spark, data_dir, "deliveries")
    load_deliveries(spark, wh, deliveries, "load-0001", _options())
    once = wh.counts(LOADED_TABLES)
    load_deliveries(spark, wh, deliveries, "load-0002", _options())
    twice = wh.counts(LOADED_TABLES)
    return spark.createDataFrame([(n, once[n], twice[n]) for n in LOADED_TABLES],
                                 "table_name string, rows_once bigint, rows_twice bigint")


def warehouse_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the ten tables when created, filled from all deliveries, emptied and filled again."""
    run, database = new_run_dir(spark, "warehouse_rebuild"), f"gatehouse_{uuid.uuid4().hex[:12]}"
    deliveries = read_table(spark, data_dir, "deliveries")
    names = ddl.create_tables(spark, database, f"{run}/tables")
    counts = [row_counts({n: spark.table(f"{database}.{n}") for n in names})]
    for attempt in ("first", "second"):
        # A warehouse of its own has no ledger of what was loaded before.
        wh = Warehouse(spark, f"{run}/{attempt}")
        load_deliveries(spark, wh, deliveries, "load-0001", _options())
        for n in names:
            wh.table(n).write.insertInto(f"{database}.{n}")
        counts.append(row_counts({n: spark.table(f"{database}.{n}") for n in names}))
        if attempt == "first":
            ddl.truncate_tables(spark, database)
            counts.append(row_counts({n: spark.table(f"{database}.{n}") for n in names}))
    ddl.drop_tables(spark, database)
    spark.sql(f"DROP DATABASE `{database}`")
    return spark.createDataFrame([(n, *[c[n] for c in counts]) for n in names],
                                 "table_name string, rows_created bigint, rows_loaded bigint, rows_emptied bigint, rows_reloaded bigint")


def warehouse_report_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings report over the warehouse after loading every delivery."""
    wh = _load(spark, data_dir, "warehouse_report_after_load").warehouse
    return _report({n: wh.table(n) for n in ["readings", "sensors", "data_types", "plot_labels"]})


def load_then_dedup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts before loading, after loading and after duplicate clean-up."""
    names = ["readings", *STATUS_TABLES]
    given = row_counts({n: read_table(spark, data_dir, n) for n in names})
    wh = _load(spark, data_dir, "load_then_dedup_counts").warehouse
    loaded = wh.counts(names)
    clean_wh = _dedup_cascade(spark, {n: wh.table(n) for n in names}, "load_then_dedup_counts")
    final = clean_wh.counts(names)
    return spark.createDataFrame([(n, given[n], loaded[n], final[n]) for n in names],
                                 "table_name string, rows_given bigint, rows_loaded bigint, rows_final bigint")


# -- maintenance ----------------------------------------------------------------------

def _dedup_cascade(spark: SparkSession, tables: dict[str, DataFrame], job: str) -> Warehouse:
    """Write readings without duplicates and status tables without their rows."""
    run = new_run_dir(spark, job)
    out = Warehouse(spark, f"{run}/deduplicated")
    out.append("readings", maintenance.surviving_readings(tables["readings"]), "rewrite")
    survivors = out.of_load("readings", "rewrite")
    # Written once, as every status table is compared with it.
    gone = out.stage("gone", maintenance.deleted_reading_keys(tables["readings"], survivors), "rewrite")
    gone = small_side(gone, BROADCAST_ROWS)
    out.write_tables({t: maintenance.without_keys(tables[t], gone) for t in STATUS_TABLES})
    out.drop_staging()
    return out


def duplicate_readings_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings without duplicates, written as the new readings table."""
    clean_wh = _dedup_cascade(spark, _tables(spark, data_dir, ["readings", *STATUS_TABLES]),
                              "duplicate_readings_delete")
    return clean_wh.table("readings")


def duplicate_readings_list(spark: SparkSession, data_dir: str, hot_rows: int = 1_000_000) -> DataFrame:
    """Readings the clean-up would delete, with their rank.

    hot_rows: a duplicate group larger than this is ranked across tasks.
    """
    return maintenance.duplicate_readings(_tables(spark, data_dir, ["readings"])["readings"], hot_rows)


def duplicate_cascade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept and lost per table by the duplicate clean-up."""
    names = ["readings", *STATUS_TABLES]
    tables = _tables(spark, data_dir, names)
    before = row_counts(tables)
    after = _dedup_cascade(spark, tables, "duplicate_cascade_counts").counts(names)
    return spark.createDataFrame(
        [(n, before[n], before[n] - after[n], after[n]) for n in names],
        "table_name string, rows_before bigint, rows_deleted bigint, rows_after bigint")


def duplicate_count_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """A one-pass estimate of how many readings the clean-up would delete."""
    return maintenance.duplicate_estimate(_tables(spark, data_dir, ["readings"])["readings"])


def integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per declared key, reference and required column."""
    return maintenance.integrity_report(_tables(spark, data_dir))


def orphan_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose sensor, data type or plot label is missing."""
    t = _tables(spark, data_dir, ["readings", "sensors", "data_types", "plot_labels"])
    return maintenance.orphan_readings(t["readings"], t["sensors"], t["data_types"], t["plot_labels"])


def purge_network_cascade(spark: SparkSession, data_dir: str, network: int = 60311) -> DataFrame:
    """Delete one network's sensors with their readings and status rows; rows lost per table."""
    names = ["sensors", "readings", *STATUS_TABLES]
    tables = _tables(spark, data_dir, names)
    run = new_run_dir(spark, "purge_network_cascade")
    out = Warehouse(spark, f"{run}/purged").write_tables(maintenance.purge_network(tables, network))
    before = row_counts(tables)
    after = out.counts(names)
    return spark.createDataFrame([(n, before[n] - after[n], after[n]) for n in names],
                                 "table_name string, rows_deleted bigint, rows_after bigint")


def case_variant_sensor_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors registered twice up to case and outer spaces, mapped to a survivor."""
    return maintenance.case_variant_sensors(_tables(spark, data_dir, ["sensors"])["sensors"])


def rekey_sensors_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings re-keyed to surviving sensors; retired sensors removed."""
    t = _tables(spark, data_dir, ["sensors", "readings"])
    run = new_run_dir(spark, "rekey_sensors_cascade")
    out = Warehouse(spark, f"{run}/rekeyed")
    mapping = out.stage("mapping", maintenance.case_variant_sensors(t["sensors"]), "rewrite")
    out.write_tables({"readings": maintenance.rekey_readings(t["readings"], mapping),
                      "sensors": maintenance.retire_sensors(t["sensors"], mapping)})
    out.drop_staging()
    return out.table("readings")


# -- reports --------------------------------------------------------------------------

def readings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All readings with sensor name, data type and plot label."""
    return _report(_tables(spark, data_dir, ["readings", "sensors", "data_types", "plot_labels"]))


def readings_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings report, newest first."""
    return reports.newest_first(readings_report(spark, data_dir))


def readings_preview(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """Up to n rows of the readings report."""
    return reports.preview(readings_report(spark, data_dir), n)


def readings_sorted_by_column(spark: SparkSession, data_dir: str, column: str = "sensorName") -> DataFrame:
    """The readings report ascending on one column, nulls last."""
    return reports.sorted_by_column(readings_report(spark, data_dir), column)


def measurement_pivot(spark: SparkSession, data_dir: str,
                      pairs: Sequence[tuple[str, str]] = tuple(reports.DEFAULT_PIVOT_PAIRS)) -> DataFrame:
    """Plot values summed per sensor for chosen (data type, plot label) pairs."""
    return reports.measurement_pivot(readings_report(spark, data_dir), list(pairs))


def reading_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading with its signal, battery, pending flag and voltage."""
    t = _tables(spark, data_dir, ["readings", *STATUS_TABLES])
    return reports.reading_status_report(t["readings"], t)


def sensor_health_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: reading count, latest message date and battery, signal, voltage and flag then."""
    t = _tables(spark, data_dir, ["readings", "sensors", *STATUS_TABLES])
    return health.latest_sensor_health(reports.reading_status_report(t["readings"], t), t["sensors"])


def reporting_gaps(spark: SparkSession, data_dir: str, min_gap_seconds: int = 1800,
                   hot_rows: int = 1_000_000) -> DataFrame:
    """Pauses longer than min_gap_seconds between consecutive reports of each sensor."""
    return health.reporting_gaps(_tables(spark, data_dir, ["readings"])["readings"], min_gap_seconds, hot_rows)


def air_quality_history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings without duplicates and with misplaced air-quality values moved, written as the new readings table."""
    t = _tables(spark, data_dir, ["readings", "plot_labels"])
    out = Warehouse(spark, f"{new_run_dir(spark, 'air_quality_history_repair')}/repaired")
    survivors = out.stage("survivors", maintenance.surviving_readings(t["readings"]), "rewrite")
    out.write_tables({"readings": history.repaired_air_quality(survivors, t["plot_labels"])})
    out.drop_staging()
    return out.table("readings")


def _numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, ["readings", "sensors", "data_types", "plot_labels"])
    return history.named_numbers(maintenance.surviving_readings(t["readings"]), t["sensors"], t["data_types"], t["plot_labels"])


def hourly_sensor_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly figures per sensor and measured quantity over the whole history."""
    return history.hourly_rollup(_numbers(spark, data_dir))


def occupancy_periods(spark: SparkSession, data_dir: str, max_gap_seconds: int = 1800) -> DataFrame:
    """When each monitored place was in use: runs of motion with no pause longer than max_gap_seconds."""
    t = _tables(spark, data_dir, ["readings", "data_types"])
    return history.occupancy_periods(t["readings"], t["data_types"], max_gap_seconds)


def occupied_zone_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone's measured conditions while people are present and while it is empty."""
    return history.occupied_zone_conditions(_numbers(spark, data_dir))


def co2_with_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each CO2 reading with the temperature last measured in its zone."""
    return series.co2_with_temperature(_numbers(spark, data_dir))


def regular_series(spark: SparkSession, data_dir: str, max_gap_seconds: int = 7200) -> DataFrame:
    """Each measured series on a ten-minute grid, with gaps of at most max_gap_seconds filled on straight lines."""
    return series.regular_series(_numbers(spark, data_dir), max_gap_seconds)


def sensor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """When a sensor's level shifted lastingly, and since when."""
    return series.lasting_shifts(_numbers(spark, data_dir)).select(*series.SERIES, "detected_at", "direction", "started_at")


def quantity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low, middle and high levels by zone, quantity and month, from daily summaries kept in a table of their own."""
    path = f"{new_run_dir(spark, 'quantity_quantiles')}/daily_levels"
    series.daily_levels(_numbers(spark, data_dir)).write.parquet(path)
    return series.levels_by_month(spark.read.parquet(path))


def active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors active in each month by application, returning, new and gone, from daily sketches kept in a table of their own."""
    t = _tables(spark, data_dir, ["readings", "sensors"])
    path = f"{new_run_dir(spark, 'active_sensors')}/daily_sensors"
    activity.daily_active_sensors(t["readings"], t["sensors"]).write.parquet(path)
    return activity.monthly_activity(spark.read.parquet(path))


def traffic_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and messages of each sensor, with subtotals by application, network and in all."""
    t = _tables(spark, data_dir, ["readings", "sensors"])
    return activity.traffic_subtotals(t["readings"], t["sensors"])


def per_sensor_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings report exported as one CSV output per sensor, read back."""
    report = readings_report(spark, data_dir).where(F.col("sensorName").isNotNull()).select(
        "sensorName", F.date_format("messageDate", "yyyy-MM-dd HH:mm:ss").alias("messageDate"),
        "rawData", "dataValue", "dataType", "plotValue", "plotLabel")
    path = f"{new_run_dir(spark, 'per_sensor_export')}/by_sensor"
    csv_io.export_partitioned(report, path, "sensorName")
    return csv_io.read_partitioned_text(spark, path, "sensorName", report.columns)


# -- sinks ----------------------------------------------------------------------------

def raw_body_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed body archived as JSON records, read back."""
    path = f"{new_run_dir(spark, 'raw_body_archive')}/archive"
    archive.write_archive(read_table(spark, data_dir, "deliveries"), path)
    return archive.read_archive(spark, path).select("delivery_id", "body")


def measurement_csv_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurement rows appended to a CSV folder, read back as text."""
    path = f"{new_run_dir(spark, 'measurement_csv_dump')}/sensorData"
    csv_io.append_csv(measurement_rows(spark, data_dir).select(*SENSOR_FIELDS), path)
    return csv_io.read_csv_text(spark, path, SENSOR_FIELDS)


def gateway_csv_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gateway rows appended to a CSV folder, read back as text."""
    path = f"{new_run_dir(spark, 'gateway_csv_dump')}/gatewayData"
    csv_io.append_csv(gateway_rows(spark, data_dir).select(*GATEWAY_FIELDS), path)
    return csv_io.read_csv_text(spark, path, GATEWAY_FIELDS)


# -- logon audit ----------------------------------------------------------------------

def allowlist_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logon classified as exact, range or unlisted."""
    return access.allowlist_status(read_table(spark, data_dir, "logon_events"),
                                   read_table(spark, data_dir, "ip_allowlist"))


def attempt_counter_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The attempts table after counting this batch of unlisted logons; written and read back."""
    counts = access.unlisted_counts(allowlist_check(spark, data_dir))
    merged = access.merge_attempts(read_table(spark, data_dir, "ip_attempts"), counts)
    path = f"{new_run_dir(spark, 'attempt_counter_merge')}/ip_attempts"
    merged.write.parquet(path)
    return spark.read.parquet(path)


def attempt_counter_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The attempts table kept by a stream over logon events, stopped and restarted once."""
    run = new_run_dir(spark, "attempt_counter_stream")
    allowlist, prior = read_table(spark, data_dir, "ip_allowlist"), read_table(spark, data_dir, "ip_attempts")
    source, name_filter = stream_source(spark, data_dir, "logon_events")
    for _ in range(2):
        q = start_attempt_stream(spark, source, allowlist, prior, f"{run}/attempts", f"{run}/checkpoint",
                                 file_glob=name_filter)
        q.awaitTermination()
    return current_attempts(spark, prior, f"{run}/attempts")

