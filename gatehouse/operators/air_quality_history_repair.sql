SELECT readingID, dataMessageGUID, sensorID, dataTypeID, plotLabelID, messageDate,
  CASE WHEN NOT off THEN rawData WHEN role = 'head' THEN '0' WHEN role = 'PM1' THEN r25 WHEN role = 'PM2.5' THEN rh ELSE r1 END AS rawData,
  CASE WHEN NOT off THEN dataValue WHEN role = 'head' THEN '0' WHEN role = 'PM1' THEN dh WHEN role = 'PM2.5' THEN d1 ELSE d25 END AS dataValue,
  plotValue
FROM (
  SELECT *, count(*) OVER m = 4 AND count(DISTINCT role) OVER m = 4
      AND bool_and((trim(rawData, ' ') = '') = (role = 'PM10') AND (trim(dataValue, ' ') = '') = (role = 'PM10')) OVER m AS off,
    max(CASE WHEN role = 'head' THEN rawData END) OVER m AS rh, max(CASE WHEN role = 'head' THEN dataValue END) OVER m AS dh,
    max(CASE WHEN role = 'PM1' THEN rawData END) OVER m AS r1, max(CASE WHEN role = 'PM1' THEN dataValue END) OVER m AS d1,
    max(CASE WHEN role = 'PM2.5' THEN rawData END) OVER m AS r25, max(CASE WHEN role = 'PM2.5' THEN dataValue END) OVER m AS d25
  FROM (
    SELECT kept.*, CASE WHEN plotLabel IN ('?g/m^3', 'µg/m^3') THEN 'head' WHEN plotLabel IN ('PM1', 'PM2.5', 'PM10') THEN plotLabel END AS role
    FROM kept LEFT JOIN plot_labels USING (plotLabelID))
  WINDOW m AS (PARTITION BY dataMessageGUID, sensorID, messageDate))
