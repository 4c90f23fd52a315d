-- Sensors whose names are equal up to case and outer spaces, mapped to the smallest sensorID.
WITH named AS (
  SELECT sensorID, sensorName, lower(trim(sensorName)) AS k FROM sensors WHERE sensorName IS NOT NULL
),
survivor AS (
  SELECT k, min(sensorID) AS sid FROM named GROUP BY k HAVING count(*) > 1
)
SELECT n.sensorID AS old_sensorID, v.sid AS new_sensorID, n.sensorName AS old_name, w.sensorName AS new_name
FROM named n
JOIN survivor v ON n.k = v.k
JOIN named w ON w.sensorID = v.sid
WHERE n.sensorID <> v.sid
