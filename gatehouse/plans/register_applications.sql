-- Application ids used by loaded measurements that the sensors' applications lack.
SELECT DISTINCT CAST(trim(applicationID) AS INTEGER) AS applicationID, CAST(NULL AS VARCHAR) AS applicationName
FROM recoded_rows
WHERE applicationID IS NOT NULL
  AND CAST(trim(applicationID) AS INTEGER) NOT IN (SELECT applicationID FROM sensors WHERE applicationID IS NOT NULL)
