-- Per sensor: reading count, latest message date and the health values at that reading.
WITH health AS (
  SELECT r.readingID, r.dataMessageGUID, r.sensorID, r.messageDate,
         s.signalStrength, b.batteryLevel, p.pendingChange, v.voltage
  FROM readings r
  LEFT JOIN (SELECT readingID, dataMessageGUID, max(signalStrength) AS signalStrength
             FROM signal_status GROUP BY 1, 2) s USING (readingID, dataMessageGUID)
  LEFT JOIN (SELECT readingID, dataMessageGUID, max(batteryLevel) AS batteryLevel
             FROM battery_status GROUP BY 1, 2) b USING (readingID, dataMessageGUID)
  LEFT JOIN (SELECT readingID, dataMessageGUID, bool_or(pendingChange) AS pendingChange
             FROM pending_changes GROUP BY 1, 2) p USING (readingID, dataMessageGUID)
  LEFT JOIN (SELECT readingID, dataMessageGUID, max(voltage) AS voltage
             FROM sensor_voltage GROUP BY 1, 2) v USING (readingID, dataMessageGUID)
  WHERE r.sensorID IS NOT NULL
),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY sensorID) AS readings,
         row_number() OVER (PARTITION BY sensorID ORDER BY messageDate DESC, readingID DESC, dataMessageGUID DESC)
           AS rn
  FROM health
)
SELECT k.sensorID, n.sensorName, k.readings, k.messageDate AS last_message_date, k.batteryLevel,
       k.signalStrength, k.voltage, k.pendingChange
FROM ranked k
LEFT JOIN (SELECT sensorID, min(sensorName) AS sensorName FROM sensors GROUP BY sensorID) n USING (sensorID)
WHERE k.rn = 1
