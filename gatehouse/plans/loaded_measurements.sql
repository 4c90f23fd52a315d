-- Load steps over recoded_rows (a CTE list; each query appends its own SELECT): typed
-- measurement rows, and for each name the warehouse member it resolves to: the existing
-- member with the smallest identifier among case variants, else the first spelling in
-- arrival order (delivery_id, msg_pos, token_pos).
typed_rows AS (
  SELECT delivery_id, msg_pos, token_pos, lower(dataMessageGUID) AS dataMessageGUID, sensorName,
         CASE WHEN regexp_full_match(messageDate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(messageDate, '%Y-%m-%d %H:%M:%S') END AS messageDate,
         left(dataType, 20) AS dataType, left(plotLabels, 20) AS plotLabel,
         left(rawData, 10) AS rawData, left(dataValue, 10) AS dataValue, left(plotValues, 10) AS plotValue,
         CASE WHEN isnan(TRY_CAST(signalStrength AS DOUBLE)) THEN NULL ELSE TRY_CAST(signalStrength AS DOUBLE) END
           AS signalStrength,
         TRY_CAST(CASE WHEN regexp_full_match(batteryLevel, '\s*[+-]?[0-9]+\s*') THEN trim(batteryLevel) END
                  AS INTEGER) AS batteryLevel,
         CASE WHEN pendingChange = '1' THEN true WHEN pendingChange = '0' THEN false END AS pendingChange,
         CASE WHEN isnan(TRY_CAST(voltage AS DOUBLE)) THEN NULL ELSE TRY_CAST(voltage AS DOUBLE) END AS voltage
  FROM recoded_rows
),
stored_sensor_names AS (
  SELECT k, name FROM (
    SELECT lower(sensorName) AS k, sensorName AS name,
           row_number() OVER (PARTITION BY lower(sensorName) ORDER BY sensorID) AS rn
    FROM sensors WHERE sensorName IS NOT NULL) s WHERE rn = 1
),
first_sensor_names AS (
  SELECT k, name FROM (
    SELECT lower(sensorName) AS k, sensorName AS name,
           row_number() OVER (PARTITION BY lower(sensorName) ORDER BY delivery_id, msg_pos, token_pos) AS rn
    FROM typed_rows WHERE sensorName IS NOT NULL) s WHERE rn = 1
),
stored_type_names AS (
  SELECT k, name FROM (
    SELECT lower(dataType) AS k, dataType AS name,
           row_number() OVER (PARTITION BY lower(dataType) ORDER BY dataTypeID) AS rn
    FROM data_types WHERE dataType IS NOT NULL) s WHERE rn = 1
),
first_type_names AS (
  SELECT k, name FROM (
    SELECT lower(dataType) AS k, dataType AS name,
           row_number() OVER (PARTITION BY lower(dataType) ORDER BY delivery_id, msg_pos, token_pos) AS rn
    FROM typed_rows WHERE dataType IS NOT NULL) s WHERE rn = 1
),
stored_label_names AS (
  SELECT k, name FROM (
    SELECT lower(plotLabel) AS k, plotLabel AS name,
           row_number() OVER (PARTITION BY lower(plotLabel) ORDER BY plotLabelID) AS rn
    FROM plot_labels WHERE plotLabel IS NOT NULL) s WHERE rn = 1
),
first_label_names AS (
  SELECT k, name FROM (
    SELECT lower(plotLabel) AS k, plotLabel AS name,
           row_number() OVER (PARTITION BY lower(plotLabel) ORDER BY delivery_id, msg_pos, token_pos) AS rn
    FROM typed_rows WHERE plotLabel IS NOT NULL) s WHERE rn = 1
),
loaded_rows AS (
  SELECT t.delivery_id, t.msg_pos, t.token_pos, t.dataMessageGUID,
         coalesce(ss.name, fs.name) AS sensorName, t.messageDate,
         coalesce(st.name, ft.name) AS dataType, coalesce(sl.name, fl.name) AS plotLabel,
         t.rawData, t.dataValue, t.plotValue, t.signalStrength, t.batteryLevel, t.pendingChange, t.voltage
  FROM typed_rows t
  LEFT JOIN stored_sensor_names ss ON ss.k = lower(t.sensorName)
  LEFT JOIN first_sensor_names fs ON fs.k = lower(t.sensorName)
  LEFT JOIN stored_type_names st ON st.k = lower(t.dataType)
  LEFT JOIN first_type_names ft ON ft.k = lower(t.dataType)
  LEFT JOIN stored_label_names sl ON sl.k = lower(t.plotLabel)
  LEFT JOIN first_label_names fl ON fl.k = lower(t.plotLabel)
)
