-- Network ids used by loaded measurements that the sensors' networks lack.
SELECT DISTINCT CAST(trim(networkID) AS INTEGER) AS networkID, CAST(NULL AS VARCHAR) AS networkName
FROM recoded_rows
WHERE CAST(trim(networkID) AS INTEGER) NOT IN (SELECT networkID FROM sensors WHERE networkID IS NOT NULL)
