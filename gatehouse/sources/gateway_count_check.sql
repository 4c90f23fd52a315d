-- Claimed message count of each gateway row against the messages its delivery carries.
SELECT g.delivery_id, g.gw_pos,
       TRY_CAST(CASE WHEN regexp_full_match(g.count, '\s*[+-]?[0-9]+\s*') THEN trim(g.count) END AS INTEGER) AS claimed,
       CAST(json_array_length(json_extract(b.j, '$.sensorMessages')) AS INTEGER) AS actual,
       TRY_CAST(CASE WHEN regexp_full_match(g.count, '\s*[+-]?[0-9]+\s*') THEN trim(g.count) END AS INTEGER)
         = CAST(json_array_length(json_extract(b.j, '$.sensorMessages')) AS INTEGER) AS matches
FROM accepted_gateways g JOIN body_shapes b ON g.delivery_id = b.delivery_id
