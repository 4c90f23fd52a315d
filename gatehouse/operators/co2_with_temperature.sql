SELECT readingID, dataMessageGUID, c.zone, c.messageDate, number AS co2, t.messageDate AS temperature_at, temperature
FROM (SELECT *, nullif(upper(trim(split_part(sensorName, ' - ', 2), ' ')), '') AS zone
      FROM numbers WHERE dataType = 'PPM' AND plotLabel = 'Instantaneous') c
ASOF LEFT JOIN (
  SELECT upper(trim(split_part(sensorName, ' - ', 2), ' ')) AS zone, messageDate, avg(number) AS temperature
  FROM numbers WHERE dataType = 'TemperatureData' AND plotLabel = 'Celsius' GROUP BY ALL) t
ON c.zone = t.zone AND c.messageDate >= t.messageDate
