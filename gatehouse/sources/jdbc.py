"""Bulk copy of warehouse tables into a relational database over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

# Parents before children, so foreign keys in the target are satisfied.
EXPORT_ORDER = ["sensors", "data_types", "plot_labels", "readings",
                "signal_status", "battery_status", "pending_changes", "sensor_voltage"]


def export_tables(
    tables: Mapping[str, DataFrame],
    url: str,
    properties: Mapping[str, str] | None = None,
    batch_size: int = 10_000,
) -> list[str]:
    """Append each table to the same-named database table, parents first.

    Each table is one distributed write; every task opens its own connection
    and sends batched inserts.  Returns the tables written, in order.
    """
    written = []
    for name in EXPORT_ORDER:
        if name not in tables:
            continue
        (tables[name].write.mode("append").option("batchsize", batch_size)
         .jdbc(url, name, properties=dict(properties or {})))
        written.append(name)
    return written
