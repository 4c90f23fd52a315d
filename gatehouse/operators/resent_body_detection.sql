-- Deliveries whose body repeats an earlier landed body byte for byte.
SELECT delivery_id, first_delivery_id, copy_no
FROM (
  SELECT delivery_id,
         first_value(delivery_id) OVER w AS first_delivery_id,
         CAST(row_number() OVER w - 1 AS INTEGER) AS copy_no
  FROM deliveries
  WHERE body IS NOT NULL AND trim(body) <> ''
  WINDOW w AS (PARTITION BY body ORDER BY received_at, delivery_id)
) t
WHERE copy_no > 0
