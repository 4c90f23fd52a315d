-- Each reading with the largest non-null value of each status table.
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
