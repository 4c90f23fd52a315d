-- Measurement rows in warehouse types and widths.
SELECT delivery_id, msg_pos, token_pos, lower(dataMessageGUID) AS dataMessageGUID,
       CASE WHEN regexp_full_match(messageDate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(messageDate, '%Y-%m-%d %H:%M:%S') END AS messageDate,
       left(rawData, 10) AS rawData, left(dataValue, 10) AS dataValue, left(plotValues, 10) AS plotValue,
       left(dataType, 20) AS dataType, left(plotLabels, 20) AS plotLabel,
       TRY_CAST(trim(applicationID) AS INTEGER) AS applicationID, TRY_CAST(trim(networkID) AS INTEGER) AS networkID,
       TRY_CAST(CASE WHEN regexp_full_match(batteryLevel, '\s*[+-]?[0-9]+\s*') THEN trim(batteryLevel) END AS INTEGER)
         AS batteryLevel,
       CASE WHEN isnan(TRY_CAST(signalStrength AS DOUBLE)) THEN NULL ELSE TRY_CAST(signalStrength AS DOUBLE) END
         AS signalStrength,
       CASE WHEN pendingChange = '1' THEN true WHEN pendingChange = '0' THEN false END AS pendingChange,
       CASE WHEN isnan(TRY_CAST(voltage AS DOUBLE)) THEN NULL ELSE TRY_CAST(voltage AS DOUBLE) END AS voltage
FROM recoded_rows
