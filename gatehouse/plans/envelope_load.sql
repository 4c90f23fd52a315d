-- One row per loaded measurement with the member spellings it resolves to.
SELECT delivery_id, msg_pos, token_pos, dataMessageGUID, sensorName, messageDate, dataType, plotLabel,
       rawData, dataValue, plotValue, signalStrength, batteryLevel, pendingChange, voltage
FROM loaded_rows
