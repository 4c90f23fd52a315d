-- Readings naming a sensor, data type or plot label that does not exist.
SELECT readingID, dataMessageGUID, missing_sensor, missing_data_type, missing_plot_label
FROM (
  SELECT r.readingID, r.dataMessageGUID,
         NOT EXISTS (SELECT 1 FROM sensors s WHERE s.sensorID = r.sensorID) AS missing_sensor,
         NOT EXISTS (SELECT 1 FROM data_types d WHERE d.dataTypeID = r.dataTypeID) AS missing_data_type,
         NOT EXISTS (SELECT 1 FROM plot_labels p WHERE p.plotLabelID = r.plotLabelID) AS missing_plot_label
  FROM readings r
) t
WHERE missing_sensor OR missing_data_type OR missing_plot_label
