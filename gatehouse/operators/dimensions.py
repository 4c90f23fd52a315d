"""Get-or-create of dimension members and surrogate-key lookup.

Members are matched by name ignoring case.  A name new to the warehouse is
registered with the spelling (and attributes) of its first measurement in
arrival order (delivery_id, msg_pos, token_pos).  Identifiers are hashes of the
table and the lower-cased name, so a re-run creates the same members.

All reductions are aggregations with map-side partial results (min_by), so a
sensor that sends a fifth of all messages costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.columns import hashed_uuid, name_key
from gatehouse.operators.joins import lookup_join, small_side
from gatehouse.options import BROADCAST_ROWS, LoadOptions

ARRIVAL_ORDER = ["delivery_id", "msg_pos", "token_pos"]

# (table, identifier column, name column) of the three named dimensions.
NAMED_DIMENSIONS = {
    "sensors": ("sensorID", "sensorName"),
    "data_types": ("dataTypeID", "dataType"),
    "plot_labels": ("plotLabelID", "plotLabel"),
}


# Code dimensions: (code column, name column).
CODES = {"networks": ("networkID", "networkName"), "applications": ("applicationID", "applicationName")}


def batch_names(measurements: DataFrame) -> DataFrame:
    """The names and codes that measurements use: dimension, name_key, name, applicationID, networkID.

    One row per dimension and name, ignoring case, with the spelling and codes
    of its first measurement in arrival order.
    """
    no_code = F.lit(None).cast("int")
    codes = {"applicationID": F.col("applicationID"), "networkID": F.col("networkID")}
    used = F.array(*[
        F.struct(F.lit(table).alias("dimension"), F.col(name_col).alias("name"),
                 *[(c if table == "sensors" else no_code).alias(n) for n, c in codes.items()])
        for table, (_, name_col) in NAMED_DIMENSIONS.items()], *[
        F.struct(F.lit(table).alias("dimension"), F.col(code_col).cast("string").alias("name"),
                 *[no_code.alias(n) for n in codes])
        for table, (code_col, _) in CODES.items()])
    rows = measurements.select(F.struct(*ARRIVAL_ORDER).alias("at"), F.explode(used).alias("m")).where("m.name is not null")
    return (rows.groupBy(F.col("m.dimension").alias("dimension"), name_key(F.col("m.name")).alias("name_key"))
            .agg(F.min_by(F.struct("m.name", *[f"m.{n}" for n in codes]), "at").alias("f"))
            .select("dimension", "name_key", "f.*"))


def members_named(existing: DataFrame, name_col: str, keys: DataFrame, keys_small: bool) -> DataFrame:
    """Rows of a dimension whose case-insensitive name is among `keys` (column name_key).

    The batch's distinct names are few next to a dimension that has grown with
    the fleet, so when their count is proven small they are broadcast and the
    dimension is only scanned and probed, never shuffled.
    """
    keyed = existing.where(F.col(name_col).isNotNull()).withColumn("name_key", name_key(F.col(name_col)))
    return keyed.join(F.broadcast(keys) if keys_small else keys, "name_key", "left_semi")


def register_members(names: DataFrame, existing: DataFrame, table: str, names_small: bool = True) -> DataFrame:
    """Members that `names` (from batch_names) has and `existing` lacks, ready to append.

    `names_small` says that the table's names were counted and fit a broadcast.
    """
    id_col, name_col = NAMED_DIMENSIONS[table]
    candidates = names.where(F.col("dimension") == table)
    known = members_named(existing, name_col, candidates.select("name_key"), names_small)
    new = candidates.join(known.select("name_key").distinct(), "name_key", "left_anti")
    attrs = ["applicationID", "networkID"] if table == "sensors" else []
    return new.select(hashed_uuid(table, F.col("name_key")).alias(id_col), F.col("name").alias(name_col), *attrs)


def register_codes(names: DataFrame, existing: DataFrame, table: str) -> DataFrame:
    """Networks or applications that `names` has and `existing` lacks, with no name."""
    code_col, name_col = CODES[table]
    used = names.where(F.col("dimension") == table).select(F.col("name").cast("int").alias(code_col))
    new = used.join(existing.select(code_col).distinct(), code_col, "left_anti")
    return new.select(code_col, F.lit(None).cast("string").alias(name_col))


def member_lookup(members: DataFrame, table: str) -> DataFrame:
    """name_key -> (identifier, stored name); among case variants the smallest id wins."""
    id_col, name_col = NAMED_DIMENSIONS[table]
    best = F.min_by(F.struct(F.col(id_col), F.col(name_col)), F.col(id_col))
    return (members.where(F.col(name_col).isNotNull())
            .groupBy(name_key(F.col(name_col)).alias("name_key"))
            .agg(best.alias("b"))
            .select("name_key", "b.*"))


def attach_keys(measurements: DataFrame, names: DataFrame, dims: dict[str, DataFrame], options: LoadOptions,
                names_small: dict[str, bool]) -> DataFrame:
    """Replace sensor, data type and plot label names by their members.

    Adds sensorID, dataTypeID and plotLabelID, and replaces the three name
    columns by the stored spellings.  The device's own sensorID is dropped.
    Each dimension is first cut to the batch's `names` (from batch_names): the
    lookup then has at most one row per such name, so if these were counted to
    be few (`names_small`) it is broadcast however large the dimension has grown.
    """
    out = measurements.drop("sensorID")
    for table, (id_col, name_col) in NAMED_DIMENSIONS.items():
        used = names.where(F.col("dimension") == table).select("name_key")
        members = members_named(dims[table], name_col, used, names_small[table]).drop("name_key")
        lookup = member_lookup(members, table).withColumnRenamed(name_col, "_stored")
        out = out.withColumn("name_key", name_key(F.col(name_col)))
        out = lookup_join(out, lookup, "name_key", "left",
                          max_broadcast_rows=options.max_broadcast_rows,
                          salt_buckets=options.salt_buckets, salt_columns=ARRIVAL_ORDER,
                          known_small=names_small[table])
        out = out.withColumn(name_col, F.col("_stored")).drop("_stored", "name_key")
    return out


def pattern_lookup(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Match incoming names, read as LIKE patterns, against stored names of the same kind.

    incoming: kind, incoming.  stored: kind, stored_id, stored_name.
    '%' is any run of characters, '_' one character, all else literal; case is
    ignored and the whole name must match.  No pair of names is enumerated:

    * a name without wildcards matches by an equi-join on (kind, lower name);
    * a name with wildcards is joined only to stored names that begin with its
      literal prefix (the text before its first wildcard), by an equi-join on
      (kind, prefix), for which stored names are listed with those of their
      prefixes that have a length in use; then the pattern is tested.
      Patterns that begin with a wildcard meet every name of their kind, which
      adaptive execution spreads over tasks like any skewed join key.
    """
    has_wildcard = F.col("incoming").contains("%") | F.col("incoming").contains("_")
    plain = incoming.where(~has_wildcard).withColumn("name_key", F.lower("incoming"))
    exact = plain.join(stored.withColumn("name_key", F.lower("stored_name")), ["kind", "name_key"], "inner")

    pats = incoming.where(has_wildcard).select(
        "kind", "incoming", F.lower(F.regexp_extract(F.col("incoming"), r"^[^%_]*", 0)).alias("prefix"))
    name = F.lower("stored_name")
    prefixes = F.transform(F.sequence(F.lit(0), F.length(name)), lambda n: F.substring(name, F.lit(1), n))
    in_use = small_side(pats.select("kind", F.length("prefix").alias("plen")).distinct(), BROADCAST_ROWS)
    listed = (stored.select("kind", "stored_id", "stored_name", F.posexplode(prefixes).alias("plen", "prefix"))
              .join(in_use, ["kind", "plen"], "left_semi"))
    candidates = pats.join(listed, ["kind", "prefix"], "inner")
    wild = candidates.where(F.regexp_like(F.col("stored_name"), like_regex(F.col("incoming"))))
    cols = ["kind", "incoming", "stored_id", "stored_name"]
    return exact.select(*cols).unionByName(wild.select(*cols))


def like_regex(pattern):
    """A case-insensitive, whole-string Java regex for a LIKE pattern column."""
    # Quote every character, then turn the quoted wildcards back into regex.
    quoted = F.regexp_replace(pattern, r"([^%_])", r"\\Q$1\\E")
    body = F.regexp_replace(F.regexp_replace(quoted, "%", ".*"), "_", ".")
    return F.concat(F.lit("(?isu)^"), body, F.lit(r"\z"))
