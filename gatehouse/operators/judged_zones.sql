zoned AS (
  SELECT *, upper(trim(split_part(sensorName, ' - ', 2), ' ')) AS zone FROM numbers
  WHERE trim(split_part(sensorName, ' - ', 2), ' ') <> ''
), judged AS (
  SELECT *, EXISTS (
    FROM zoned m WHERE m.zone = z.zone AND m.dataType = 'MotionDetect' AND trim(m.plotValue, ' ') = '1'
      AND m.messageDate BETWEEN z.messageDate - INTERVAL 10 MINUTE AND z.messageDate) AS occupied
  FROM zoned z WHERE dataType <> 'MotionDetect'
)
