-- The four status values of each new reading; readingID = md5('readings:<delivery>:<message>:<token>').
, reading_keys AS (
  SELECT *, md5('readings:' || delivery_id || ':' || msg_pos || ':' || token_pos) AS h FROM typed_rows
)
SELECT delivery_id, msg_pos, token_pos,
       substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-'
       || substr(h, 21, 12) AS readingID,
       dataMessageGUID, signalStrength, batteryLevel, pendingChange, voltage
FROM reading_keys
