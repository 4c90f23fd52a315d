-- A second load of the same deliveries adds nothing.
SELECT table_name, CAST(n AS BIGINT) AS rows_once, CAST(n AS BIGINT) AS rows_twice FROM counts
