"""Warehouse maintenance: duplicate removal, integrity checks, purges and re-keys.

Parquet tables have no row-level DELETE or UPDATE, so each job returns the new
tables as DataFrames (or writes them to a new warehouse) instead of editing in
place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.operators.joins import lookup_join, small_side
from gatehouse.operators.ranking import row_number_in_groups
from gatehouse.options import BROADCAST_ROWS
from gatehouse.schemas import READING_KEY, STATUS_TABLES, WAREHOUSE

READING_COLUMNS = WAREHOUSE["readings"].fieldNames()
# Order inside a duplicate group: readingID, then the other columns, so the
# survivor and the ranks agree even on rows that share a readingID.
TIE_ORDER = ["readingID", *[c for c in READING_COLUMNS if c != "readingID"]]


def duplicate_key() -> list[Column]:
    """What makes two readings the same measurement.

    Identifiers and date compare exactly; the three text values compare with
    trailing spaces removed and case ignored (leading spaces count).
    """
    exact = [F.col(c) for c in ["dataMessageGUID", "sensorID", "dataTypeID", "plotLabelID", "messageDate"]]
    texts = [F.lower(F.rtrim(F.col(c))) for c in ["rawData", "dataValue", "plotValue"]]
    return exact + texts


def rank_duplicates(readings: DataFrame, hot_rows: int = 1_000_000) -> DataFrame:
    """Readings with rownum: 1, 2, ... by readingID within each duplicate group.

    The grouping key includes the message GUID, so groups are normally a
    message's copies; a group of copies holding a large share of all rows is
    numbered across many tasks (see operators.ranking).
    """
    return row_number_in_groups(readings.select(*READING_COLUMNS), duplicate_key(), TIE_ORDER, "rownum",
                                hot_rows=hot_rows)


def surviving_readings(readings: DataFrame) -> DataFrame:
    """One reading per duplicate group: the one with the smallest readingID, as stored.

    An aggregation, not a window: each task reduces its share of a group to
    one candidate before the shuffle, so a huge group of copies costs one row
    per task.
    """
    best = F.min(F.struct(*[F.col(c) for c in TIE_ORDER]))
    return readings.groupBy(*duplicate_key()).agg(best.alias("_r")).select(*[F.col(f"_r.{c}") for c in READING_COLUMNS])


def duplicate_readings(readings: DataFrame, hot_rows: int = 1_000_000) -> DataFrame:
    """The readings the clean-up deletes, with their rank in their group."""
    return rank_duplicates(readings, hot_rows).where(F.col("rownum") > 1)


def deleted_reading_keys(readings: DataFrame, survivors: DataFrame) -> DataFrame:
    """Keys of deleted readings that no surviving reading shares.

    Every key of a reading that is not a survivor's key belongs only to
    deleted readings, so this is a distinct-then-anti-join on keys: no ranking.
    """
    return readings.select(*READING_KEY).distinct().join(survivors.select(*READING_KEY), READING_KEY, "left_anti")


def without_keys(status: DataFrame, keys: DataFrame) -> DataFrame:
    """Status rows whose reading key is not in `keys`."""
    return status.join(keys, READING_KEY, "left_anti")


def duplicate_estimate(readings: DataFrame, relative_sd: float = 0.005) -> DataFrame:
    """total, an estimate of the number of duplicate groups, and of the duplicates.

    One pass with a HyperLogLog++ sketch over a 64-bit hash of the duplicate key:
    no shuffle of rows, only one small sketch per task.
    """
    groups = F.approx_count_distinct(F.xxhash64(*duplicate_key()), relative_sd)
    return (readings.agg(F.count(F.lit(1)).alias("total"), groups.alias("distinct_estimate"))
            .select("total", "distinct_estimate",
                    (F.col("total") - F.col("distinct_estimate")).alias("duplicates_estimate")))


# -- integrity ----------------------------------------------------------------

def _one(name: str, violations: Column, df: DataFrame) -> DataFrame:
    return df.agg(violations.cast("long").alias("violations")).select(
        F.lit(name).alias("constraint_name"), "violations")


def primary_key_violations(name: str, df: DataFrame, key: list[str]) -> DataFrame:
    """Rows whose key occurs more than once, plus rows with a null key part."""
    null_part = F.lit(False)
    for c in key:
        null_part = null_part | F.col(c).isNull()
    dup = (df.where(~null_part).groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
           .where(F.col("n") > 1).select(F.col("n").alias("v")))
    nulls = df.where(null_part).select(F.lit(1).cast("long").alias("v"))
    return _one(name, F.coalesce(F.sum("v"), F.lit(0)), dup.unionByName(nulls))


def not_null_violations(table: str, df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: nn_<table>_<column> and its null count, in one pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(f"nn_{table}_{c}").alias("constraint_name"), F.col(c).cast("long").alias("violations"))
        for c in columns])))


def _unpivot(counts: DataFrame, names: dict[str, str]) -> DataFrame:
    """One row per (constraint name, count column) of a single-row aggregate."""
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("constraint_name"), F.col(c).cast("long").alias("violations"))
        for name, c in names.items()])))


def reading_checks(tables: dict[str, DataFrame], max_broadcast_rows: int, salt_buckets: int) -> DataFrame:
    """Foreign keys of readings to the three dimensions and its not-null columns, in one pass.

    Each parent's distinct identifiers are looked up (broadcast when small,
    salted shuffle otherwise) and flagged; one aggregation then counts the
    missing references and nulls.
    """
    r = tables["readings"]
    counts, names = [], {}
    for parent, key in [("sensors", "sensorID"), ("data_types", "dataTypeID"), ("plot_labels", "plotLabelID")]:
        flag = f"_has_{key}"
        ids = tables[parent].where(F.col(key).isNotNull()).select(key).distinct().withColumn(flag, F.lit(True))
        r = lookup_join(r, ids, key, "left", max_broadcast_rows=max_broadcast_rows,
                        salt_buckets=salt_buckets, salt_columns=READING_KEY)
        counts.append(F.count_if(F.col(key).isNotNull() & F.col(flag).isNull()).alias(f"fk_{parent}"))
        names[f"fk_readings_{parent}"] = f"fk_{parent}"
    for c in READING_COLUMNS:
        counts.append(F.count_if(F.col(c).isNull()).alias(f"nn_{c}"))
        names[f"nn_readings_{c}"] = f"nn_{c}"
    return _unpivot(r.agg(*counts), names)


def status_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """Foreign keys of the four status tables to readings and their not-null columns.

    The status tables are stacked with their name, so readings' keys are
    shuffled once for all four reference checks.
    """
    stacked = None
    for table in STATUS_TABLES:
        part = tables[table].select(F.lit(table).alias("table_name"), *READING_KEY)
        stacked = part if stacked is None else stacked.unionByName(part)
    tags = F.broadcast(stacked.sparkSession.createDataFrame([(t,) for t in STATUS_TABLES], "table_name string"))
    complete = stacked.where(F.col("readingID").isNotNull() & F.col("dataMessageGUID").isNotNull())
    missing = (complete.join(tables["readings"].select(*READING_KEY).distinct(), READING_KEY, "left_anti")
               .groupBy("table_name").agg(F.count(F.lit(1)).alias("n")))
    fk = tags.join(missing, "table_name", "left").select(
        F.concat(F.lit("fk_"), F.col("table_name"), F.lit("_readings")).alias("constraint_name"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("violations"))
    nulls = stacked.groupBy("table_name").agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in READING_KEY])
    nulls = tags.join(nulls, "table_name", "left").select(F.inline(F.array(*[
        F.struct(F.concat(F.lit("nn_"), F.col("table_name"), F.lit(f"_{c}")).alias("constraint_name"),
                 F.coalesce(F.col(c), F.lit(0)).cast("long").alias("violations"))
        for c in READING_KEY])))
    return fk.unionByName(nulls)


def integrity_report(tables: dict[str, DataFrame], *, max_broadcast_rows: int = BROADCAST_ROWS,
                     salt_buckets: int = 16) -> DataFrame:
    """Violations per declared constraint of the warehouse (0 when clean).

    Readings, the largest table, is read three times: once for its references
    and nulls, once for its primary key, once for its keys as a parent.
    """
    parts = [
        primary_key_violations("pk_sensors", tables["sensors"], ["sensorID"]),
        primary_key_violations("pk_data_types", tables["data_types"], ["dataTypeID"]),
        primary_key_violations("pk_plot_labels", tables["plot_labels"], ["plotLabelID"]),
        primary_key_violations("pk_readings", tables["readings"], READING_KEY),
        reading_checks(tables, max_broadcast_rows, salt_buckets),
        status_checks(tables),
    ]
    nullable = {("sensors", "sensorName")}
    for table in ["sensors", "data_types", "plot_labels"]:
        cols = [c for c in WAREHOUSE[table].fieldNames() if (table, c) not in nullable]
        parts.append(not_null_violations(table, tables[table], cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_readings(readings: DataFrame, sensors: DataFrame, data_types: DataFrame, plot_labels: DataFrame,
                    *, max_broadcast_rows: int = BROADCAST_ROWS, salt_buckets: int = 16) -> DataFrame:
    """Readings that name a sensor, data type or plot label the warehouse lacks."""
    r = readings.select(*READING_KEY, "sensorID", "dataTypeID", "plotLabelID")
    flags = []
    for parent, key in [(sensors, "sensorID"), (data_types, "dataTypeID"), (plot_labels, "plotLabelID")]:
        flag = f"_has_{key}"
        ids = parent.select(key).distinct().withColumn(flag, F.lit(True))
        r = lookup_join(r, ids, key, "left", max_broadcast_rows=max_broadcast_rows,
                        salt_buckets=salt_buckets, salt_columns=READING_KEY)
        flags.append(F.col(flag).isNull())
    out = r.select(*READING_KEY, flags[0].alias("missing_sensor"), flags[1].alias("missing_data_type"),
                   flags[2].alias("missing_plot_label"))
    return out.where(F.col("missing_sensor") | F.col("missing_data_type") | F.col("missing_plot_label"))


# -- purge and re-key ------------------------------------------------------------

def purge_network(tables: dict[str, DataFrame], network: int, max_broadcast_rows: int = BROADCAST_ROWS
                  ) -> dict[str, DataFrame]:
    """Delete a network's sensors and, by cascade, their readings and status rows.

    Existing orphans are kept.  Returns the six tables after the delete.
    """
    sensors = tables["sensors"]
    on_network = F.coalesce(F.col("networkID") == F.lit(network), F.lit(False))
    doomed = small_side(sensors.where(on_network).select("sensorID").distinct(), max_broadcast_rows)
    readings = tables["readings"]
    doomed_keys = small_side(readings.join(doomed, "sensorID", "left_semi").select(*READING_KEY).distinct(),
                             max_broadcast_rows)
    out = {
        "sensors": sensors.where(~on_network),
        "readings": readings.join(doomed, "sensorID", "left_anti"),
    }
    for table in STATUS_TABLES:
        out[table] = without_keys(tables[table], doomed_keys)
    return out


def case_variant_sensors(sensors: DataFrame, *, max_broadcast_rows: int = BROADCAST_ROWS,
                         salt_buckets: int = 16) -> DataFrame:
    """Sensors registered twice under names equal up to case and outer spaces.

    One row per extra member, mapped to the survivor (smallest sensorID).  The
    survivor of each name group comes from an aggregation with partial
    results, then is looked up by every member, so even a name shared by a
    large share of all sensors is spread over many tasks.
    """
    named = sensors.where(F.col("sensorName").isNotNull()).select(
        "sensorID", "sensorName", F.lower(F.trim(F.col("sensorName"))).alias("_g"))
    groups = (named.groupBy("_g")
              .agg(F.min_by(F.struct("sensorID", "sensorName"), F.col("sensorID")).alias("_s"),
                   F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") > 1).drop("_n"))
    members = lookup_join(named, groups, "_g", "inner", max_broadcast_rows=max_broadcast_rows,
                          salt_buckets=salt_buckets, salt_columns=["sensorID"])
    return members.where(F.col("sensorID") != F.col("_s.sensorID")).select(
        F.col("sensorID").alias("old_sensorID"), F.col("_s.sensorID").alias("new_sensorID"),
        F.col("sensorName").alias("old_name"), F.col("_s.sensorName").alias("new_name"))


def rekey_readings(readings: DataFrame, mapping: DataFrame, *, max_broadcast_rows: int = BROADCAST_ROWS,
                   salt_buckets: int = 16) -> DataFrame:
    """Carry old sensor keys to new ones in readings; unmapped rows are unchanged."""
    m = mapping.select(F.col("old_sensorID").alias("sensorID"), F.col("new_sensorID").alias("_new"))
    joined = lookup_join(readings, m, "sensorID", "left", max_broadcast_rows=max_broadcast_rows,
                         salt_buckets=salt_buckets, salt_columns=READING_KEY)
    return joined.withColumn("sensorID", F.coalesce(F.col("_new"), F.col("sensorID"))).select(*READING_COLUMNS)


def retire_sensors(sensors: DataFrame, mapping: DataFrame) -> DataFrame:
    """Sensors without the re-keyed (retired) members."""
    return sensors.join(mapping.select(F.col("old_sensorID").alias("sensorID")), "sensorID", "left_anti")
