SELECT sensorID, date_trunc('hour', messageDate) AS hour, dataType, plotLabel, sensorName,
  count(*) AS readings, min(number) AS min_value, avg(number) AS mean_value, max(number) AS max_value
FROM numbers GROUP BY ALL
