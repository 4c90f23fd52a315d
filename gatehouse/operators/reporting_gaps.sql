-- Pauses longer than 30 minutes between consecutive reports of each sensor.
SELECT sensorID, gap_start, gap_end, gap_seconds FROM (
  SELECT sensorID, lag(messageDate) OVER (PARTITION BY sensorID ORDER BY messageDate) AS gap_start,
         messageDate AS gap_end,
         date_diff('second', lag(messageDate) OVER (PARTITION BY sensorID ORDER BY messageDate), messageDate)
           AS gap_seconds
  FROM (SELECT DISTINCT sensorID, messageDate FROM readings
        WHERE sensorID IS NOT NULL AND messageDate IS NOT NULL) r
) g
WHERE gap_seconds > 1800
