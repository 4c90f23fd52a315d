WITH reports AS (
  SELECT sensorID, messageDate, bool_or(trim(plotValue, ' ') = '1') AS motion
  FROM readings JOIN data_types USING (dataTypeID)
  WHERE dataType = 'MotionDetect' AND trim(plotValue, ' ') IN ('0', '1') GROUP BY ALL
), marked AS (
  SELECT *, motion AND NOT coalesce(lag(motion) OVER s AND messageDate - lag(messageDate) OVER s <= INTERVAL 30 MINUTE, false) AS begins
  FROM reports WINDOW s AS (PARTITION BY sensorID ORDER BY messageDate)
), numbered AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY sensorID ORDER BY messageDate) AS period FROM marked
)
SELECT sensorID, min(messageDate) AS started, max(messageDate) AS ended, count(*) AS reports
FROM numbered WHERE motion GROUP BY sensorID, period
