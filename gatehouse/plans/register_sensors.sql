-- Sensors the load adds: each name unknown to sensors (case ignored), with the spelling,
-- applicationID and networkID of its first measurement; id = md5('sensors:' || lower name) as a UUID.
, first_sensor_rows AS (
  SELECT * FROM (
    SELECT lower(sensorName) AS k, sensorName,
           TRY_CAST(trim(applicationID) AS INTEGER) AS applicationID, TRY_CAST(trim(networkID) AS INTEGER) AS networkID,
           row_number() OVER (PARTITION BY lower(sensorName) ORDER BY delivery_id, msg_pos, token_pos) AS rn
    FROM recoded_rows WHERE sensorName IS NOT NULL) f
  WHERE rn = 1
)
SELECT substr(md5('sensors:' || k), 1, 8) || '-' || substr(md5('sensors:' || k), 9, 4) || '-'
       || substr(md5('sensors:' || k), 13, 4) || '-' || substr(md5('sensors:' || k), 17, 4) || '-'
       || substr(md5('sensors:' || k), 21, 12) AS sensorID,
       sensorName, applicationID, networkID
FROM first_sensor_rows
WHERE k NOT IN (SELECT lower(sensorName) FROM sensors WHERE sensorName IS NOT NULL)
