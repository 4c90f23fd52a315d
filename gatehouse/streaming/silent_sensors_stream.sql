SELECT deviceID, min(sensorName) FILTER (messageDate = last_message) AS sensorName, last_message, count(*) AS messages
FROM (
  SELECT sensorID AS deviceID, sensorName, CAST(messageDate AS TIMESTAMP) AS messageDate,
    max(CAST(messageDate AS TIMESTAMP)) OVER (PARTITION BY sensorID) AS last_message
  FROM accepted_messages WHERE networkID = '58947' AND sensorID IS NOT NULL AND sensorName IS NOT NULL)
WHERE last_message < (SELECT max(received_at) FROM deliveries) - INTERVAL 24 HOUR
GROUP BY deviceID, last_message
