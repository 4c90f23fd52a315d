"""Join strategies with explicit size checks and hot-key splitting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """Whether `df` has at most `max_rows` rows, reading no more than max_rows + 1."""
    return df.limit(max_rows + 1).count() <= max_rows


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    *,
    max_broadcast_rows: int,
    salt_buckets: int,
    salt_columns: Sequence[str],
    known_small: bool | None = None,
    may_be_hot: Column | None = None,
) -> DataFrame:
    """Join a large fact table to a lookup that is unique on `key`.

    A lookup of checked size is broadcast, so the facts never shuffle.  A larger
    one is joined by a shuffle in which each fact row takes a salt from a hash
    of `salt_columns` and its position, and the lookup is replicated once per
    salt value: a key that holds a third of all facts is spread over
    `salt_buckets` tasks instead of landing in one.  (Joins of two large
    tables leave skew to adaptive execution, which splits only the skewed
    partitions instead of replicating a large side.)  The larger lookup asks for a
    merge join, as Spark would take a well-packed file for small and broadcast
    it, copies and all.  The result is the same either way.  `known_small`
    passes a size bound the caller has already proven, saving the check.
    `may_be_hot`, a condition on the key, says which keys can have very many
    facts: only these are spread and replicated.
    """
    small = has_at_most(lookup, max_broadcast_rows) if known_small is None else known_small
    if small:
        return facts.join(F.broadcast(lookup), key, how)
    # The row's position takes part in the salt, so even identical rows (a group
    # of exact copies) are spread over the buckets.
    salt = F.xxhash64(*[F.col(c) for c in salt_columns], F.monotonically_increasing_id())
    buckets = F.lit(salt_buckets) if may_be_hot is None else F.when(may_be_hot, salt_buckets).otherwise(1)
    salted_facts = facts.withColumn("_salt", F.pmod(salt, buckets).cast("int"))
    salted_lookup = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), buckets - 1)))
    return salted_facts.join(salted_lookup.hint("merge"), [key, "_salt"], how).drop("_salt")


def small_side(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark `df` for broadcast when its size is checked to be small."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def patch_overlay(patch: DataFrame, base: DataFrame, key: Sequence[str], how: str = "full_outer") -> DataFrame:
    """Overlay `patch` on `base`, aligned on `key`: non-null patch cells win.

    Rows and columns of both sides are kept (base's columns first), like
    pandas' combine_first.  One full outer join; keys appear once.  With
    how="left", only base's rows are kept, and a patch marked for broadcast
    leaves base where it is.
    """
    key = list(key)
    base_cols = [c for c in base.columns if c not in key]
    patch_only = [c for c in patch.columns if c not in key and c not in base_cols]
    b = base.select(*key, *[F.col(c).alias(f"_b_{c}") for c in base_cols])
    p = patch.select(*key, *[F.col(c).alias(f"_p_{c}") for c in patch.columns if c not in key])
    joined = b.join(p, key, how)
    out = []
    for c in base_cols:
        out.append((F.coalesce(F.col(f"_p_{c}"), F.col(f"_b_{c}")) if c in patch.columns else F.col(f"_b_{c}"))
                   .alias(c))
    out += [F.col(f"_p_{c}").alias(c) for c in patch_only]
    return joined.select(*key, *out)
