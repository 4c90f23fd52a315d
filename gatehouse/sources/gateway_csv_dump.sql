-- The gateway rows' eleven text fields, as the CSV dump reads back.
SELECT gatewayID, gatewayName, accountID, networkID, messageType, power, batteryLevel, date, count,
       signalStrength, pendingChange
FROM accepted_gateways
