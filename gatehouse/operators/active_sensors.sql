WITH seen AS (
  SELECT DISTINCT applicationID, date_trunc('month', messageDate)::DATE AS month, sensorID FROM readings JOIN sensors USING (sensorID)
), moments AS (
  SELECT applicationID, month, sensorID, true AS now, false AS before FROM seen
  UNION ALL SELECT applicationID, (month + INTERVAL 1 MONTH)::DATE, sensorID, false, true FROM seen
), sensors_by_month AS (
  SELECT applicationID, month, sensorID, bool_or(now) AS now, bool_or(before) AS before FROM moments GROUP BY ALL
)
SELECT applicationID, month, count(*) FILTER (now) AS active, count(*) FILTER (now AND before) AS "returning",
  count(*) FILTER (now AND NOT before) AS new, count(*) FILTER (before AND NOT now) AS gone
FROM sensors_by_month WHERE month <= (SELECT max(month) FROM seen) GROUP BY ALL
