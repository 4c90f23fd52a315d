-- Per gateway and day of arrival: deliveries, refused deliveries and messages of accepted ones.
, traffic AS (
  SELECT CASE WHEN b.gateway_type = 'OBJECT' THEN json_extract_string(b.j, '$.gatewayMessage.gatewayID')
              WHEN b.gateway_type = 'ARRAY' THEN json_extract_string(b.j, '$.gatewayMessage[0].gatewayID')
         END AS gatewayID,
         CAST(b.received_at AS DATE) AS day, a.reason IS NOT NULL AS rejected,
         CASE WHEN a.reason IS NULL THEN json_array_length(json_extract(b.j, '$.sensorMessages')) END AS messages
  FROM body_shapes b JOIN acceptance a ON a.delivery_id = b.delivery_id
)
SELECT gatewayID, day, CAST(count(*) AS BIGINT) AS deliveries, CAST(count(*) FILTER (WHERE rejected) AS BIGINT)
       AS rejected, CAST(coalesce(sum(messages), 0) AS BIGINT) AS messages
FROM traffic
GROUP BY gatewayID, day
