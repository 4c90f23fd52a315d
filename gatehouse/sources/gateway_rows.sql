-- The eleven text fields of every gateway item of every accepted delivery.
SELECT delivery_id, gw_pos, gatewayID, gatewayName, accountID, networkID, messageType, power, batteryLevel,
       date, count, signalStrength, pendingChange
FROM accepted_gateways
