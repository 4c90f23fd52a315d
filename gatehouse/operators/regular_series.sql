SELECT sensorID, dataType, plotLabel, grid_time,
  CASE WHEN grid_time = messageDate THEN value
       ELSE before_value + (value - before_value) * epoch(grid_time - before_date) / epoch(messageDate - before_date) END AS value
FROM (
  SELECT *, unnest(generate_series(
    CASE WHEN messageDate - before_date <= INTERVAL 2 HOUR THEN time_bucket(INTERVAL 10 MINUTE, before_date) + INTERVAL 10 MINUTE
         ELSE time_bucket(INTERVAL 10 MINUTE, messageDate - INTERVAL 1 MICROSECOND) + INTERVAL 10 MINUTE END,
    messageDate, INTERVAL 10 MINUTE)) AS grid_time
  FROM (
    SELECT *, lag(messageDate) OVER s AS before_date, lag(value) OVER s AS before_value
    FROM (SELECT sensorID, dataType, plotLabel, messageDate, avg(number) AS value FROM numbers
          WHERE dataType NOT IN ('MotionDetect', 'LightDetect', 'Count') GROUP BY ALL)
    WINDOW s AS (PARTITION BY sensorID, dataType, plotLabel ORDER BY messageDate)))
