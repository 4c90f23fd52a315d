-- The sixteen text fields of every message of every accepted delivery.
SELECT delivery_id, msg_pos, sensorID, sensorName, applicationID, networkID, dataMessageGUID, state,
       messageDate, rawData, dataType, dataValue, plotValues, plotLabels, batteryLevel, signalStrength,
       pendingChange, voltage
FROM accepted_messages
