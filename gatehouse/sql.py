"""SQL statements of the queries whose result plain SQL can state.

Each statement reads the tables as views of the same names and is kept as a
.sql file beside the operator that computes the query.  The test suite runs
them on DuckDB and compares with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_OPERATORS = Path(__file__).parent / "operators"
_SOURCES = Path(__file__).parent / "sources"
_PLANS = Path(__file__).parent / "plans"
_STREAMING = Path(__file__).parent / "streaming"

# Shared CTE lists that envelope queries build on, in dependency order.
ENVELOPE_STEPS = [_SOURCES / "envelopes.sql"]
CLEANING_STEPS = [_SOURCES / "envelopes.sql", _OPERATORS / "clean.sql"]
LOAD_STEPS = [*CLEANING_STEPS, _PLANS / "loaded_measurements.sql"]

# CTE lists over the stored readings.
KEPT_STEPS = [_OPERATORS / "kept_readings.sql"]
NUMBER_STEPS = [*KEPT_STEPS, _OPERATORS / "named_numbers.sql"]

# Query name -> (steps it builds on, its final SELECT).
COMPOSED = {
    "envelope_rejects": (ENVELOPE_STEPS, _SOURCES / "envelope_rejects.sql"),
    "sensor_message_rows": (ENVELOPE_STEPS, _SOURCES / "sensor_message_rows.sql"),
    "gateway_rows": (ENVELOPE_STEPS, _SOURCES / "gateway_rows.sql"),
    "gateway_count_check": (ENVELOPE_STEPS, _SOURCES / "gateway_count_check.sql"),
    "message_lateness": (ENVELOPE_STEPS, _SOURCES / "message_lateness.sql"),
    "network_filter": (ENVELOPE_STEPS, _OPERATORS / "network_filter.sql"),
    "trailing_trim": (CLEANING_STEPS, _OPERATORS / "trailing_trim.sql"),
    "air_quality_repair": (CLEANING_STEPS, _OPERATORS / "air_quality_repair.sql"),
    "zip_explode": (CLEANING_STEPS, _OPERATORS / "zip_explode.sql"),
    "pending_flag_recode": (CLEANING_STEPS, _OPERATORS / "pending_flag_recode.sql"),
    "measurement_rows": (CLEANING_STEPS, _OPERATORS / "measurement_rows.sql"),
    "typed_projection": (CLEANING_STEPS, _OPERATORS / "typed_projection.sql"),
    "envelope_load": (LOAD_STEPS, _PLANS / "envelope_load.sql"),
    "incremental_load_batches": (LOAD_STEPS, _PLANS / "envelope_load.sql"),
    "envelope_stream_load": (LOAD_STEPS, _PLANS / "envelope_load.sql"),
    "warehouse_report_after_load": (LOAD_STEPS, _PLANS / "warehouse_report_after_load.sql"),
    "gateway_csv_dump": (ENVELOPE_STEPS, _SOURCES / "gateway_csv_dump.sql"),
    "measurement_csv_dump": (CLEANING_STEPS, _SOURCES / "measurement_csv_dump.sql"),
    "pattern_name_lookup": (LOAD_STEPS, _OPERATORS / "pattern_name_lookup.sql"),
    "register_networks": (CLEANING_STEPS, _PLANS / "register_networks.sql"),
    "register_applications": (CLEANING_STEPS, _PLANS / "register_applications.sql"),
    "reload_same_deliveries": ([*LOAD_STEPS, _PLANS / "loaded_counts.sql"], _PLANS / "reload_same_deliveries.sql"),
    "warehouse_snapshot": ([*LOAD_STEPS, _PLANS / "loaded_counts.sql"], _PLANS / "warehouse_snapshot.sql"),
    "register_sensors": (LOAD_STEPS, _PLANS / "register_sensors.sql"),
    "register_data_types": (LOAD_STEPS, _PLANS / "register_data_types.sql"),
    "register_plot_labels": (LOAD_STEPS, _PLANS / "register_plot_labels.sql"),
    "surrogate_key_lookup": (LOAD_STEPS, _PLANS / "surrogate_key_lookup.sql"),
    "status_rows_load": (LOAD_STEPS, _PLANS / "status_rows_load.sql"),
    "load_then_dedup_counts": (LOAD_STEPS, _PLANS / "load_then_dedup_counts.sql"),
    "air_quality_history_repair": (KEPT_STEPS, _OPERATORS / "air_quality_history_repair.sql"),
    "hourly_sensor_rollup": (NUMBER_STEPS, _OPERATORS / "hourly_sensor_rollup.sql"),
    "occupied_zone_conditions": ([*NUMBER_STEPS, _OPERATORS / "judged_zones.sql"], _OPERATORS / "occupied_zone_conditions.sql"),
    "co2_with_temperature": (NUMBER_STEPS, _OPERATORS / "co2_with_temperature.sql"),
    "regular_series": (NUMBER_STEPS, _OPERATORS / "regular_series.sql"),
    "device_name_history": (ENVELOPE_STEPS, _OPERATORS / "device_name_history.sql"),
    "silent_sensors_stream": (ENVELOPE_STEPS, _STREAMING / "silent_sensors_stream.sql"),
    "warehouse_rebuild": (LOAD_STEPS, _PLANS / "warehouse_rebuild.sql"),
    "gateway_daily_traffic": (ENVELOPE_STEPS, _OPERATORS / "gateway_daily_traffic.sql"),
}

# Query name -> SQL file beside its operator.
SQL_FILES = {
    "readings_report": _OPERATORS / "readings_report.sql",
    "readings_newest_first": _OPERATORS / "readings_newest_first.sql",
    "readings_sorted_by_column": _OPERATORS / "readings_sorted_by_sensor_name.sql",
    "orphan_readings": _OPERATORS / "orphan_readings.sql",
    "duplicate_readings_list": _OPERATORS / "duplicate_readings_list.sql",
    "duplicate_readings_delete": _OPERATORS / "duplicate_readings_delete.sql",
    "duplicate_cascade_counts": _OPERATORS / "duplicate_cascade_counts.sql",
    "case_variant_sensor_merge": _OPERATORS / "case_variant_sensor_merge.sql",
    "rekey_sensors_cascade": _OPERATORS / "rekey_sensors_cascade.sql",
    "reading_status_report": _OPERATORS / "reading_status_report.sql",
    "measurement_pivot": _OPERATORS / "measurement_pivot.sql",
    "purge_network_cascade": _OPERATORS / "purge_network_cascade.sql",
    "resent_body_detection": _OPERATORS / "resent_body_detection.sql",
    "integrity_report": _OPERATORS / "integrity_report.sql",
    "raw_body_archive": _SOURCES / "raw_body_archive.sql",
    "per_sensor_export": _SOURCES / "per_sensor_export.sql",
    "reporting_gaps": _OPERATORS / "reporting_gaps.sql",
    "occupancy_periods": _OPERATORS / "occupancy_periods.sql",
    "active_sensors": _OPERATORS / "active_sensors.sql",
    "traffic_subtotals": _OPERATORS / "traffic_subtotals.sql",
    "alert_notifications": _OPERATORS / "alert_notifications.sql",
    "sensor_health_latest": _OPERATORS / "sensor_health_latest.sql",
}


def _composed(steps: list[Path], final: Path) -> str:
    ctes = ",\n".join(p.read_text().strip() for p in steps)
    return f"WITH\n{ctes}\n{final.read_text()}"


def query_sql() -> dict[str, str]:
    """Query name -> SQL text."""
    out = {name: path.read_text() for name, path in SQL_FILES.items()}
    out.update({name: _composed(steps, final) for name, (steps, final) in COMPOSED.items()})
    return out
