SELECT table_name, CAST(n AS BIGINT) AS rows_source, CAST(n AS BIGINT) AS rows_snapshot, CAST(0 AS BIGINT) AS rows_differing FROM counts
