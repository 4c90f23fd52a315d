SELECT table_name, 0 AS rows_created, n AS rows_loaded, 0 AS rows_emptied, n AS rows_reloaded
FROM (
  SELECT 'applications' AS table_name, count(DISTINCT CAST(trim(applicationID) AS INTEGER)) AS n FROM recoded_rows
  UNION ALL SELECT 'networks', count(DISTINCT CAST(trim(networkID) AS INTEGER)) FROM recoded_rows
  UNION ALL SELECT 'sensors', count(DISTINCT lower(sensorName)) FROM typed_rows
  UNION ALL SELECT 'data_types', count(DISTINCT lower(dataType)) FROM typed_rows
  UNION ALL SELECT 'plot_labels', count(DISTINCT lower(plotLabel)) FROM typed_rows
  UNION ALL SELECT t, (SELECT count(*) FROM typed_rows)
  FROM unnest(['readings', 'signal_status', 'battery_status', 'pending_changes', 'sensor_voltage']) AS u(t))
