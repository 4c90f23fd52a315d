-- Seconds between each network message and its gateway's single timestamp.
SELECT m.delivery_id, m.msg_pos, m.dataMessageGUID,
       CASE WHEN regexp_full_match(g.date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(g.date, '%Y-%m-%d %H:%M:%S') END AS gateway_date,
       CASE WHEN regexp_full_match(m.messageDate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(m.messageDate, '%Y-%m-%d %H:%M:%S') END AS message_date,
       CAST(date_diff('second',
            CASE WHEN regexp_full_match(m.messageDate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(m.messageDate, '%Y-%m-%d %H:%M:%S') END,
            CASE WHEN regexp_full_match(g.date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(g.date, '%Y-%m-%d %H:%M:%S') END) AS BIGINT) AS lag_seconds
FROM accepted_messages m JOIN accepted_gateways g ON m.delivery_id = g.delivery_id AND g.is_object
WHERE m.networkID = '58947'
