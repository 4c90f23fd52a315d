-- The measurement rows' sixteen text fields, as the CSV dump reads back.
SELECT sensorID, sensorName, applicationID, networkID, dataMessageGUID, state, messageDate, rawData, dataType,
       dataValue, plotValues, plotLabels, batteryLevel, signalStrength, pendingChange, voltage
FROM recoded_rows
