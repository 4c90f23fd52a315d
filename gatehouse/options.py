"""Parameters of the envelope load.  The defaults reproduce the production setup."""

from __future__ import annotations

from dataclasses import dataclass, field

# The air-quality label string that triggers the particulate repair.  The
# question mark stands where gateways lose the micro sign.
DEFAULT_AQ_LABELS = ("?g/m^3|PM1|PM2.5|PM10",)

# The three-part air-quality data type and its four-part repair.
AQ_DATA_TYPE = "Micrograms|Micrograms|Micrograms"
AQ_DATA_TYPE_REPAIRED = "Micrograms|Micrograms|Micrograms|Micrograms"

# Largest lookup, in rows, that is broadcast to every executor (about 80 MB of
# name, key and identifier); larger lookups join by a salted shuffle.
BROADCAST_ROWS = 500_000

# Literal delimiters of the packed fields: URL-encoded comma, pipe, URL-encoded pipe.
PACKED_DELIMITERS = ("%2c", "|", "%7c")


@dataclass(frozen=True)
class LoadOptions:
    """How envelopes are filtered, cleaned and typed.

    network: messages whose networkID text equals this are loaded.
    trim_prefixes: sensor-name prefixes (case-insensitive) whose rawData ends in
        a four-character filler that must be cut.
    aq_labels: plotLabels values that mark an air-quality message to repair.
    value_width / name_width: warehouse text widths for values and for names.
    max_broadcast_rows: dimension lookups at or below this many rows are
        broadcast; larger ones are joined by a salted shuffle.
    salt_buckets: how many ways a hot dimension key is split in a shuffle join.
    """

    network: str = "58947"
    trim_prefixes: tuple[str, ...] = ("av",)
    aq_labels: tuple[str, ...] = DEFAULT_AQ_LABELS
    value_width: int = 10
    name_width: int = 20
    delimiters: tuple[str, ...] = field(default=PACKED_DELIMITERS)
    max_broadcast_rows: int = BROADCAST_ROWS
    salt_buckets: int = 16
