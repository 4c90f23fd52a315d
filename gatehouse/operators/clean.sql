-- Cleaning steps over accepted_messages (a CTE list; each query appends its own SELECT):
-- trailing trim for names starting with 'av', air-quality repair for the '?' label,
-- split of the five packed fields on %2c, | and %7c, and the pending-flag recode.
trimmed_messages AS (
  SELECT delivery_id, msg_pos, sensorID, sensorName, applicationID, networkID, dataMessageGUID, state,
         messageDate,
         CASE WHEN starts_with(lower(sensorName), 'av')
              THEN CASE WHEN length(rawData) <= 4 THEN '' ELSE left(rawData, length(rawData) - 4) END
              ELSE rawData END AS rawData,
         dataType, dataValue, plotValues, plotLabels, batteryLevel, signalStrength, pendingChange, voltage
  FROM accepted_messages
),
aq_tokens AS (
  SELECT *, coalesce(plotLabels = '?g/m^3|PM1|PM2.5|PM10', false) AS aq_fires,
         string_split('0%7c' || rawData, '%7c') AS aq_raw
  FROM trimmed_messages
),
repaired_messages AS (
  SELECT delivery_id, msg_pos, sensorID, sensorName, applicationID, networkID, dataMessageGUID, state,
         messageDate,
         CASE WHEN aq_fires THEN CASE WHEN len(aq_raw) >= 4
                                      THEN concat_ws('%7c', aq_raw[1], aq_raw[4], aq_raw[2], aq_raw[3]) END
              ELSE rawData END AS rawData,
         CASE WHEN dataType = 'Micrograms|Micrograms|Micrograms' THEN 'Micrograms|Micrograms|Micrograms|Micrograms'
              ELSE dataType END AS dataType,
         CASE WHEN aq_fires THEN '0|' || dataValue ELSE dataValue END AS dataValue,
         plotValues, plotLabels, batteryLevel, signalStrength, pendingChange, voltage
  FROM aq_tokens
),
token_lists AS (
  SELECT *, regexp_split_to_array(rawData, '%2c|\||%7c') AS l_raw,
         regexp_split_to_array(dataValue, '%2c|\||%7c') AS l_value,
         regexp_split_to_array(dataType, '%2c|\||%7c') AS l_type,
         regexp_split_to_array(plotValues, '%2c|\||%7c') AS l_plot,
         regexp_split_to_array(plotLabels, '%2c|\||%7c') AS l_label
  FROM repaired_messages
  WHERE networkID = '58947'
),
token_positions AS (
  SELECT *, unnest(range(greatest(len(l_raw), len(l_value), len(l_type), len(l_plot), len(l_label))))
         AS token_pos
  FROM token_lists
),
split_rows AS (
  SELECT delivery_id, msg_pos, CAST(token_pos AS INTEGER) AS token_pos, sensorID, sensorName, applicationID,
         networkID, dataMessageGUID, state, messageDate,
         coalesce(l_raw[token_pos + 1], '') AS rawData, coalesce(l_type[token_pos + 1], '') AS dataType,
         coalesce(l_value[token_pos + 1], '') AS dataValue, coalesce(l_plot[token_pos + 1], '') AS plotValues,
         coalesce(l_label[token_pos + 1], '') AS plotLabels, batteryLevel, signalStrength, pendingChange, voltage
  FROM token_positions
),
recoded_rows AS (
  SELECT delivery_id, msg_pos, token_pos, sensorID, sensorName, applicationID, networkID, dataMessageGUID,
         state, messageDate, rawData, dataType, dataValue, plotValues, plotLabels, batteryLevel,
         signalStrength,
         CASE WHEN pendingChange = 'False' THEN '0' WHEN pendingChange = 'True' THEN '1'
              ELSE pendingChange END AS pendingChange,
         voltage
  FROM split_rows
)
