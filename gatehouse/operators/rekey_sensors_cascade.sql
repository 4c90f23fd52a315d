-- Readings with sensor keys carried from retired case-variant sensors to their survivors.
WITH named AS (
  SELECT sensorID, lower(trim(sensorName)) AS k FROM sensors WHERE sensorName IS NOT NULL
),
survivor AS (
  SELECT k, min(sensorID) AS sid FROM named GROUP BY k HAVING count(*) > 1
),
mapping AS (
  SELECT n.sensorID AS old_sensorID, v.sid AS new_sensorID FROM named n JOIN survivor v ON n.k = v.k
  WHERE n.sensorID <> v.sid
)
SELECT r.readingID, r.dataMessageGUID, coalesce(m.new_sensorID, r.sensorID) AS sensorID, r.dataTypeID,
       r.plotLabelID, r.messageDate, r.rawData, r.dataValue, r.plotValue
FROM readings r LEFT JOIN mapping m ON r.sensorID = m.old_sensorID
