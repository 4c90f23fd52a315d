-- Each measurement's sensor, data type and plot label identifiers: the smallest stored id among
-- case variants, else the id the load gives the new member.
, stored_sensor_ids AS (SELECT lower(sensorName) AS k, min(sensorID) AS id FROM sensors
                        WHERE sensorName IS NOT NULL GROUP BY 1),
stored_type_ids AS (SELECT lower(dataType) AS k, min(dataTypeID) AS id FROM data_types
                    WHERE dataType IS NOT NULL GROUP BY 1),
stored_label_ids AS (SELECT lower(plotLabel) AS k, min(plotLabelID) AS id FROM plot_labels
                     WHERE plotLabel IS NOT NULL GROUP BY 1),
keyed AS (
  SELECT t.delivery_id, t.msg_pos, t.token_pos,
         coalesce(s.id, 'sensors:' || lower(t.sensorName)) AS s, s.id IS NOT NULL AS s_stored,
         coalesce(d.id, 'data_types:' || lower(t.dataType)) AS d, d.id IS NOT NULL AS d_stored,
         coalesce(p.id, 'plot_labels:' || lower(t.plotLabel)) AS p, p.id IS NOT NULL AS p_stored
  FROM typed_rows t
  LEFT JOIN stored_sensor_ids s ON s.k = lower(t.sensorName)
  LEFT JOIN stored_type_ids d ON d.k = lower(t.dataType)
  LEFT JOIN stored_label_ids p ON p.k = lower(t.plotLabel)
)
SELECT delivery_id, msg_pos, token_pos,
       CASE WHEN s_stored THEN s ELSE substr(md5(s), 1, 8) || '-' || substr(md5(s), 9, 4) || '-' || substr(md5(s), 13, 4)
            || '-' || substr(md5(s), 17, 4) || '-' || substr(md5(s), 21, 12) END AS sensorID,
       CASE WHEN d_stored THEN d ELSE substr(md5(d), 1, 8) || '-' || substr(md5(d), 9, 4) || '-' || substr(md5(d), 13, 4)
            || '-' || substr(md5(d), 17, 4) || '-' || substr(md5(d), 21, 12) END AS dataTypeID,
       CASE WHEN p_stored THEN p ELSE substr(md5(p), 1, 8) || '-' || substr(md5(p), 9, 4) || '-' || substr(md5(p), 13, 4)
            || '-' || substr(md5(p), 17, 4) || '-' || substr(md5(p), 21, 12) END AS plotLabelID
FROM keyed
