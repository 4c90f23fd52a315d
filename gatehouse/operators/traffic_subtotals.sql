SELECT CASE bit_count(GROUPING(networkID, applicationID, sensorID)) WHEN 0 THEN 'sensor' WHEN 1 THEN 'application' WHEN 2 THEN 'network' ELSE 'all' END AS level,
  networkID, applicationID, sensorID, CAST(sum(n) AS BIGINT) AS readings, count(*) AS messages
FROM (SELECT sensorID, dataMessageGUID, count(*) AS n FROM readings GROUP BY ALL) LEFT JOIN sensors USING (sensorID)
GROUP BY ROLLUP (networkID, applicationID, sensorID)
