, device_rows AS (
  SELECT sensorID AS deviceID, sensorName, lower(sensorName) AS name, CAST(messageDate AS TIMESTAMP) AS messageDate,
    lower(dataMessageGUID) AS guid
  FROM accepted_messages WHERE networkID = '58947' AND sensorID IS NOT NULL AND sensorName IS NOT NULL
), steps AS (
  SELECT *, coalesce(name <> lag(name) OVER (PARTITION BY deviceID ORDER BY messageDate, name), true) AS begins
  FROM (SELECT DISTINCT deviceID, messageDate, name FROM device_rows)
), periods AS (
  SELECT *, CAST(sum(begins::INT) OVER (PARTITION BY deviceID ORDER BY messageDate, name) AS BIGINT) AS period FROM steps
)
SELECT deviceID, period, min(sensorName) AS sensorName, min(messageDate) AS started, max(messageDate) AS ended,
  count(DISTINCT guid) AS messages
FROM periods JOIN device_rows USING (deviceID, messageDate, name) GROUP BY deviceID, period
