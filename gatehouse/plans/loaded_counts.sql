-- Table sizes after one load of every delivery.
counts AS (
  SELECT 'sensors' AS table_name,
         (SELECT count(*) FROM sensors)
         + (SELECT count(DISTINCT lower(sensorName)) FROM typed_rows
            WHERE sensorName IS NOT NULL
              AND lower(sensorName) NOT IN (SELECT lower(sensorName) FROM sensors WHERE sensorName IS NOT NULL)) AS n
  UNION ALL
  SELECT 'data_types',
         (SELECT count(*) FROM data_types)
         + (SELECT count(DISTINCT lower(dataType)) FROM typed_rows
            WHERE lower(dataType) NOT IN (SELECT lower(dataType) FROM data_types WHERE dataType IS NOT NULL))
  UNION ALL
  SELECT 'plot_labels',
         (SELECT count(*) FROM plot_labels)
         + (SELECT count(DISTINCT lower(plotLabel)) FROM typed_rows
            WHERE lower(plotLabel) NOT IN (SELECT lower(plotLabel) FROM plot_labels WHERE plotLabel IS NOT NULL))
  UNION ALL
  SELECT 'networks',
         (SELECT count(*) FROM (SELECT DISTINCT networkID FROM sensors
                                UNION SELECT CAST(trim(networkID) AS INTEGER) FROM recoded_rows) n)
  UNION ALL
  SELECT 'applications',
         (SELECT count(*) FROM (SELECT DISTINCT applicationID FROM sensors
                                UNION SELECT CAST(trim(applicationID) AS INTEGER) FROM recoded_rows
                                WHERE applicationID IS NOT NULL) a)
  UNION ALL
  SELECT 'readings', (SELECT count(*) FROM typed_rows)
  UNION ALL
  SELECT 'signal_status', (SELECT count(*) FROM typed_rows)
  UNION ALL
  SELECT 'battery_status', (SELECT count(*) FROM typed_rows)
  UNION ALL
  SELECT 'pending_changes', (SELECT count(*) FROM typed_rows)
  UNION ALL
  SELECT 'sensor_voltage', (SELECT count(*) FROM typed_rows)
  UNION ALL
  SELECT 'rejects', (SELECT count(*) FROM acceptance WHERE reason IS NOT NULL)
)
