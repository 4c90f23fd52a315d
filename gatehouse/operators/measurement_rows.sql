-- Cleaned, split measurement rows in text form.
SELECT delivery_id, msg_pos, token_pos, sensorID, sensorName, applicationID, networkID, dataMessageGUID, state,
       messageDate, rawData, dataType, dataValue, plotValues, plotLabels, batteryLevel, signalStrength,
       pendingChange, voltage
FROM recoded_rows
