-- Common steps of the envelope queries (a CTE list; each query appends its own SELECT).
-- Parse every landed body, decide acceptance with the first failed check, and flatten
-- the messages and gateway items of accepted deliveries, all fields as JSON text.
parsed_bodies AS (
  SELECT delivery_id, received_at, body,
         CASE WHEN body IS NOT NULL AND trim(body) <> '' AND json_valid(body)
                   AND json_type(CAST(body AS JSON)) = 'OBJECT'
              THEN CAST(body AS JSON) END AS j
  FROM deliveries
),
body_shapes AS (
  SELECT delivery_id, received_at, body, j,
         json_type(j, '$.gatewayMessage') AS gateway_type,
         json_type(j, '$.sensorMessages') AS messages_type
  FROM parsed_bodies
),
all_messages AS (
  SELECT b.delivery_id, CAST(t.ord - 1 AS INTEGER) AS msg_pos, t.m
  FROM body_shapes b,
       unnest(CAST(json_extract(b.j, '$.sensorMessages') AS JSON[])) WITH ORDINALITY AS t(m, ord)
  WHERE b.messages_type = 'ARRAY'
),
message_fields AS (
  SELECT delivery_id, msg_pos,
         m->>'sensorID' AS sensorID, m->>'sensorName' AS sensorName, m->>'applicationID' AS applicationID,
         m->>'networkID' AS networkID, m->>'dataMessageGUID' AS dataMessageGUID, m->>'state' AS state,
         m->>'messageDate' AS messageDate, m->>'rawData' AS rawData, m->>'dataType' AS dataType,
         m->>'dataValue' AS dataValue, m->>'plotValues' AS plotValues, m->>'plotLabels' AS plotLabels,
         m->>'batteryLevel' AS batteryLevel, m->>'signalStrength' AS signalStrength,
         m->>'pendingChange' AS pendingChange, m->>'voltage' AS voltage
  FROM all_messages
),
message_failures AS (
  SELECT delivery_id,
         bool_or(rawData IS NULL OR dataType IS NULL OR dataValue IS NULL OR plotValues IS NULL
                 OR plotLabels IS NULL) AS packed_null,
         bool_or(NOT coalesce(regexp_full_match(dataMessageGUID,
                 '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'), false)) AS bad_guid,
         bool_or(NOT coalesce(regexp_full_match(messageDate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 AND try_strptime(messageDate, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)) AS bad_date,
         bool_or((applicationID IS NOT NULL AND (NOT regexp_full_match(applicationID, '\s*[+-]?[0-9]+\s*')
                                                 OR TRY_CAST(trim(applicationID) AS INTEGER) IS NULL))
              OR (networkID IS NOT NULL AND (NOT regexp_full_match(networkID, '\s*[+-]?[0-9]+\s*')
                                             OR TRY_CAST(trim(networkID) AS INTEGER) IS NULL))
              OR (batteryLevel IS NOT NULL AND (NOT regexp_full_match(batteryLevel, '\s*[+-]?[0-9]+\s*')
                                                OR TRY_CAST(trim(batteryLevel) AS INTEGER) IS NULL))) AS bad_int,
         bool_or((signalStrength IS NOT NULL AND TRY_CAST(signalStrength AS DOUBLE) IS NULL)
              OR (voltage IS NOT NULL AND TRY_CAST(voltage AS DOUBLE) IS NULL)) AS bad_number,
         bool_or(coalesce(plotLabels = '?g/m^3|PM1|PM2.5|PM10', false)
                 AND coalesce(len(string_split(
                       CASE WHEN starts_with(lower(sensorName), 'av')
                            THEN CASE WHEN length(rawData) <= 4 THEN '' ELSE left(rawData, length(rawData) - 4) END
                            ELSE rawData END, '%7c')) < 3, false)) AS aq_short
  FROM message_fields
  WHERE networkID = '58947'
  GROUP BY delivery_id
),
acceptance AS (
  SELECT b.delivery_id,
         CASE WHEN b.body IS NULL THEN 'body is null'
              WHEN trim(b.body) = '' THEN 'body is blank'
              WHEN b.j IS NULL THEN 'body is not a JSON object'
              WHEN b.messages_type IS NOT NULL AND b.messages_type NOT IN ('ARRAY', 'NULL')
                THEN 'sensorMessages is not an array'
              WHEN b.gateway_type IS NULL OR b.gateway_type = 'NULL' THEN 'gatewayMessage is missing'
              WHEN b.messages_type IS NULL OR b.messages_type = 'NULL' THEN 'sensorMessages is missing or not an array'
              WHEN f.packed_null THEN 'a packed field is null'
              WHEN f.bad_guid THEN 'dataMessageGUID is not an 8-4-4-4-12 hexadecimal identifier'
              WHEN f.bad_date THEN 'messageDate is not a valid yyyy-MM-dd HH:mm:ss'
              WHEN f.bad_int THEN 'applicationID, networkID or batteryLevel is not an integer'
              WHEN f.bad_number THEN 'signalStrength or voltage is not a number'
              WHEN f.aq_short THEN 'air-quality rawData has fewer than three tokens'
         END AS reason
  FROM body_shapes b LEFT JOIN message_failures f ON b.delivery_id = f.delivery_id
),
accepted_messages AS (
  SELECT m.* FROM message_fields m JOIN acceptance v ON m.delivery_id = v.delivery_id WHERE v.reason IS NULL
),
accepted_gateway_items AS (
  SELECT b.delivery_id, 0 AS gw_pos, json_extract(b.j, '$.gatewayMessage') AS g, true AS is_object
  FROM body_shapes b JOIN acceptance v ON b.delivery_id = v.delivery_id
  WHERE v.reason IS NULL AND b.gateway_type = 'OBJECT'
  UNION ALL
  SELECT b.delivery_id, CAST(t.ord - 1 AS INTEGER), t.g, false
  FROM body_shapes b JOIN acceptance v ON b.delivery_id = v.delivery_id,
       unnest(CAST(json_extract(b.j, '$.gatewayMessage') AS JSON[])) WITH ORDINALITY AS t(g, ord)
  WHERE v.reason IS NULL AND b.gateway_type = 'ARRAY'
),
accepted_gateways AS (
  SELECT delivery_id, gw_pos, is_object,
         g->>'gatewayID' AS gatewayID, g->>'gatewayName' AS gatewayName, g->>'accountID' AS accountID,
         g->>'networkID' AS networkID, g->>'messageType' AS messageType, g->>'power' AS power,
         g->>'batteryLevel' AS batteryLevel, g->>'date' AS date, g->>'count' AS count,
         g->>'signalStrength' AS signalStrength, g->>'pendingChange' AS pendingChange
  FROM accepted_gateway_items
)
