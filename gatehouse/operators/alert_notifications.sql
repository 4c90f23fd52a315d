SELECT delivery_id,
  CASE WHEN regexp_full_match(j->>'date', '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND regexp_full_match(j->>'time', '[0-9]{1,2}:[0-9]{2}')
    THEN try_strptime((j->>'date') || ' ' || (j->>'time'), '%Y-%m-%d %H:%M') END AS alerted_at,
  CASE WHEN regexp_full_match(j->>'readingDate', '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND regexp_full_match(j->>'readingTime', '[0-9]{1,2}:[0-9]{2}')
    THEN try_strptime((j->>'readingDate') || ' ' || (j->>'readingTime'), '%Y-%m-%d %H:%M') END AS read_at,
  CASE WHEN regexp_full_match(j->>'originalReadingDate', '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND regexp_full_match(j->>'originalReadingTime', '[0-9]{1,2}:[0-9]{2}')
    THEN try_strptime((j->>'originalReadingDate') || ' ' || (j->>'originalReadingTime'), '%Y-%m-%d %H:%M') END AS original_read_at,
  j->>'subject' AS subject, j->>'reading' AS reading, j->>'rule' AS rule, j->>'originalReading' AS originalReading, j->>'acknowledgeURL' AS acknowledgeURL, j->>'parentAccount' AS parentAccount,
  j->>'deviceID' AS deviceID, j->>'name' AS name, j->>'networkID' AS networkID, j->>'network' AS network, j->>'accountID' AS accountID, j->>'accountNumber' AS accountNumber, j->>'companyName' AS companyName
FROM (SELECT delivery_id, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM deliveries)
WHERE json_type(j) = 'OBJECT' AND j->>'rule' IS NOT NULL AND j->>'gatewayMessage' IS NULL AND j->>'sensorMessages' IS NULL
