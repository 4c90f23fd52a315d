"""Scalar column expressions.  All are built-in Spark functions, so they stay
inside whole-stage code generation."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"
DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# Decimal notation only: Spark also reads 2.9d, 3F and 0x1p3 as numbers.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


EPOCH = "1970-01-01 00:00:00"


def epoch_seconds(at: Column) -> Column:
    """Seconds since 1970 of a timestamp without time zone."""
    return F.timestamp_diff("SECOND", F.lit(EPOCH).cast("timestamp_ntz"), at)


def hashed_uuid(*parts: Column | str) -> Column:
    """A deterministic identifier: md5 of the ':'-joined parts laid out 8-4-4-4-12.

    Re-running a load gives the same identifiers, so retries and replays are
    idempotent and results can be compared across runs.
    """
    h = F.md5(F.concat_ws(":", *[F.lit(p) if isinstance(p, str) else p for p in parts]))
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
        F.substring(h, 17, 4), F.substring(h, 21, 12),
    )


def is_uuid(c: Column) -> Column:
    """True for 8-4-4-4-12 hexadecimal text in any case; false for null."""
    return F.coalesce(c.rlike(UUID_PATTERN), F.lit(False))


def parse_datetime(c: Column) -> Column:
    """Text in exactly 'yyyy-MM-dd HH:mm:ss' to TIMESTAMP_NTZ; null when invalid."""
    return F.when(c.rlike(DATETIME_PATTERN), c.try_cast("timestamp_ntz"))


def parse_int(c: Column) -> Column:
    return c.try_cast("int")


def parse_double(c: Column) -> Column:
    """Text in decimal notation to double; null for all else, and for numbers too large."""
    d = F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))
    return F.when(F.abs(d) < float("inf"), d)


def not_int(c: Column) -> Column:
    """True when a non-null text is not an integer."""
    return c.isNotNull() & c.try_cast("int").isNull()


def not_number(c: Column) -> Column:
    """True when a non-null text is not a number."""
    return c.isNotNull() & parse_double(c).isNull()


def starts_with_any(c: Column, prefixes: Iterable[str]) -> Column:
    """Case-insensitive prefix match anchored at the first character.

    An empty prefix list matches nothing.
    """
    prefixes = [p.lower() for p in prefixes]
    if not prefixes:
        return F.lit(False)
    low = F.lower(c)
    cond = low.startswith(prefixes[0])
    for p in prefixes[1:]:
        cond = cond | low.startswith(p)
    return cond


def delimiter_regex(delimiters: Iterable[str]) -> str:
    """A regex matching any of the literal delimiters."""
    return "|".join(re.escape(d) for d in delimiters)


def split_tokens(c: Column, delimiters: Iterable[str]) -> Column:
    """Split on any literal delimiter, keeping empty tokens; '' is one '' token."""
    return F.split(c, delimiter_regex(delimiters), -1)


def name_key(c: Column) -> Column:
    """The case-insensitive comparison key of a dimension name."""
    return F.lower(c)
