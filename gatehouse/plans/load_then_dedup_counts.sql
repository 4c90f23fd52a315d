-- Row counts of readings and status tables as given, after loading every delivery, and after
-- the duplicate clean-up (smallest readingID per group kept; status rows of deleted readings
-- removed unless a kept reading shares their key).
, stored_sensor_ids AS (SELECT lower(sensorName) AS k, min(sensorID) AS id FROM sensors
                        WHERE sensorName IS NOT NULL GROUP BY 1),
stored_type_ids AS (SELECT lower(dataType) AS k, min(dataTypeID) AS id FROM data_types
                    WHERE dataType IS NOT NULL GROUP BY 1),
stored_label_ids AS (SELECT lower(plotLabel) AS k, min(plotLabelID) AS id FROM plot_labels
                     WHERE plotLabel IS NOT NULL GROUP BY 1),
new_rows AS (
  SELECT md5('readings:' || t.delivery_id || ':' || t.msg_pos || ':' || t.token_pos) AS h,
         coalesce(s.id, md5('sensors:' || lower(t.sensorName))) AS sensorID,
         coalesce(d.id, md5('data_types:' || lower(t.dataType))) AS dataTypeID,
         coalesce(p.id, md5('plot_labels:' || lower(t.plotLabel))) AS plotLabelID,
         s.id IS NULL AS s_new, d.id IS NULL AS d_new, p.id IS NULL AS p_new, t.*
  FROM typed_rows t
  LEFT JOIN stored_sensor_ids s ON s.k = lower(t.sensorName)
  LEFT JOIN stored_type_ids d ON d.k = lower(t.dataType)
  LEFT JOIN stored_label_ids p ON p.k = lower(t.plotLabel)
),
uuid_rows AS (
  SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-'
           || substr(h, 21, 12) AS readingID,
         dataMessageGUID,
         CASE WHEN s_new THEN substr(sensorID, 1, 8) || '-' || substr(sensorID, 9, 4) || '-' || substr(sensorID, 13, 4)
              || '-' || substr(sensorID, 17, 4) || '-' || substr(sensorID, 21, 12) ELSE sensorID END AS sensorID,
         CASE WHEN d_new THEN substr(dataTypeID, 1, 8) || '-' || substr(dataTypeID, 9, 4) || '-'
              || substr(dataTypeID, 13, 4) || '-' || substr(dataTypeID, 17, 4) || '-' || substr(dataTypeID, 21, 12)
              ELSE dataTypeID END AS dataTypeID,
         CASE WHEN p_new THEN substr(plotLabelID, 1, 8) || '-' || substr(plotLabelID, 9, 4) || '-'
              || substr(plotLabelID, 13, 4) || '-' || substr(plotLabelID, 17, 4) || '-' || substr(plotLabelID, 21, 12)
              ELSE plotLabelID END AS plotLabelID,
         messageDate, rawData, dataValue, plotValue
  FROM new_rows
),
all_readings AS (
  SELECT readingID, dataMessageGUID, sensorID, dataTypeID, plotLabelID, messageDate, rawData, dataValue, plotValue
  FROM readings
  UNION ALL
  SELECT * FROM uuid_rows
),
all_status AS (
  SELECT 'signal_status' AS table_name, readingID, dataMessageGUID FROM signal_status
  UNION ALL SELECT 'battery_status', readingID, dataMessageGUID FROM battery_status
  UNION ALL SELECT 'pending_changes', readingID, dataMessageGUID FROM pending_changes
  UNION ALL SELECT 'sensor_voltage', readingID, dataMessageGUID FROM sensor_voltage
  UNION ALL SELECT x.table_name, u.readingID, u.dataMessageGUID FROM uuid_rows u,
    (VALUES ('signal_status'), ('battery_status'), ('pending_changes'), ('sensor_voltage')) x(table_name)
),
ranked AS (
  SELECT readingID, dataMessageGUID, row_number() OVER (
           PARTITION BY dataMessageGUID, sensorID, dataTypeID, plotLabelID, messageDate,
                        lower(rtrim(rawData)), lower(rtrim(dataValue)), lower(rtrim(plotValue))
           ORDER BY readingID) AS rownum
  FROM all_readings
),
gone AS (
  SELECT DISTINCT readingID, dataMessageGUID FROM ranked WHERE rownum > 1
  EXCEPT
  SELECT readingID, dataMessageGUID FROM ranked WHERE rownum = 1
),
counts AS (
  SELECT 'readings' AS table_name, (SELECT count(*) FROM readings) AS given,
         (SELECT count(*) FROM all_readings) AS loaded, (SELECT count(*) FROM ranked WHERE rownum = 1) AS final
  UNION ALL
  SELECT x.table_name,
         (SELECT count(*) FROM all_status a WHERE a.table_name = x.table_name)
           - (SELECT count(*) FROM uuid_rows),
         (SELECT count(*) FROM all_status a WHERE a.table_name = x.table_name),
         (SELECT count(*) FROM all_status a WHERE a.table_name = x.table_name)
           - (SELECT count(*) FROM all_status a JOIN gone g USING (readingID, dataMessageGUID)
              WHERE a.table_name = x.table_name)
  FROM (VALUES ('signal_status'), ('battery_status'), ('pending_changes'), ('sensor_voltage')) x(table_name)
)
SELECT table_name, CAST(given AS BIGINT) AS rows_given, CAST(loaded AS BIGINT) AS rows_loaded,
       CAST(final AS BIGINT) AS rows_final
FROM counts
