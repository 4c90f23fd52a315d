-- Rows before, deleted and after the duplicate clean-up, per table.
WITH ranked AS (
  SELECT readingID, dataMessageGUID, row_number() OVER (
           PARTITION BY dataMessageGUID, sensorID, dataTypeID, plotLabelID, messageDate,
                        lower(rtrim(rawData)), lower(rtrim(dataValue)), lower(rtrim(plotValue))
           ORDER BY readingID) AS rownum
  FROM readings
),
gone AS (
  SELECT DISTINCT readingID, dataMessageGUID FROM ranked WHERE rownum > 1
  EXCEPT
  SELECT readingID, dataMessageGUID FROM ranked WHERE rownum = 1
),
counts AS (
  SELECT 'readings' AS table_name, (SELECT count(*) FROM readings) AS rows_before,
         (SELECT count(*) FROM ranked WHERE rownum > 1) AS rows_deleted
  UNION ALL
  SELECT 'signal_status', (SELECT count(*) FROM signal_status),
         (SELECT count(*) FROM signal_status x JOIN gone g USING (readingID, dataMessageGUID))
  UNION ALL
  SELECT 'battery_status', (SELECT count(*) FROM battery_status),
         (SELECT count(*) FROM battery_status x JOIN gone g USING (readingID, dataMessageGUID))
  UNION ALL
  SELECT 'pending_changes', (SELECT count(*) FROM pending_changes),
         (SELECT count(*) FROM pending_changes x JOIN gone g USING (readingID, dataMessageGUID))
  UNION ALL
  SELECT 'sensor_voltage', (SELECT count(*) FROM sensor_voltage),
         (SELECT count(*) FROM sensor_voltage x JOIN gone g USING (readingID, dataMessageGUID))
)
SELECT table_name, CAST(rows_before AS BIGINT) AS rows_before, CAST(rows_deleted AS BIGINT) AS rows_deleted,
       CAST(rows_before - rows_deleted AS BIGINT) AS rows_after
FROM counts
