-- Rows deleted and kept per table when the sensors of network 60311 are deleted with cascade.
WITH doomed AS (SELECT sensorID FROM sensors WHERE networkID = 60311),
gone AS (SELECT DISTINCT readingID, dataMessageGUID FROM readings WHERE sensorID IN (SELECT sensorID FROM doomed)),
counts AS (
  SELECT 'sensors' AS table_name, (SELECT count(*) FROM sensors) AS n,
         (SELECT count(*) FROM sensors WHERE networkID = 60311) AS d
  UNION ALL
  SELECT 'readings', (SELECT count(*) FROM readings),
         (SELECT count(*) FROM readings WHERE sensorID IN (SELECT sensorID FROM doomed))
  UNION ALL
  SELECT 'signal_status', (SELECT count(*) FROM signal_status),
         (SELECT count(*) FROM signal_status JOIN gone USING (readingID, dataMessageGUID))
  UNION ALL
  SELECT 'battery_status', (SELECT count(*) FROM battery_status),
         (SELECT count(*) FROM battery_status JOIN gone USING (readingID, dataMessageGUID))
  UNION ALL
  SELECT 'pending_changes', (SELECT count(*) FROM pending_changes),
         (SELECT count(*) FROM pending_changes JOIN gone USING (readingID, dataMessageGUID))
  UNION ALL
  SELECT 'sensor_voltage', (SELECT count(*) FROM sensor_voltage),
         (SELECT count(*) FROM sensor_voltage JOIN gone USING (readingID, dataMessageGUID))
)
SELECT table_name, CAST(d AS BIGINT) AS rows_deleted, CAST(n - d AS BIGINT) AS rows_after FROM counts
