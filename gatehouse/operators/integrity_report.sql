-- Violations per declared primary key, foreign key and required column (0 when clean).
SELECT 'pk_sensors' AS constraint_name, CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM sensors WHERE sensorID IS NOT NULL GROUP BY sensorID HAVING count(*) > 1) g), 0) + (SELECT count(*) FROM sensors WHERE sensorID IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT 'pk_data_types' AS constraint_name, CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM data_types WHERE dataTypeID IS NOT NULL GROUP BY dataTypeID HAVING count(*) > 1) g), 0) + (SELECT count(*) FROM data_types WHERE dataTypeID IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT 'pk_plot_labels' AS constraint_name, CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM plot_labels WHERE plotLabelID IS NOT NULL GROUP BY plotLabelID HAVING count(*) > 1) g), 0) + (SELECT count(*) FROM plot_labels WHERE plotLabelID IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT 'pk_readings' AS constraint_name, CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM readings WHERE readingID IS NOT NULL AND dataMessageGUID IS NOT NULL GROUP BY readingID, dataMessageGUID HAVING count(*) > 1) g), 0) + (SELECT count(*) FROM readings WHERE readingID IS NULL OR dataMessageGUID IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT 'fk_readings_sensors', CAST((SELECT count(*) FROM readings c WHERE c.sensorID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sensors p WHERE p.sensorID = c.sensorID)) AS BIGINT)
UNION ALL
SELECT 'fk_readings_data_types', CAST((SELECT count(*) FROM readings c WHERE c.dataTypeID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM data_types p WHERE p.dataTypeID = c.dataTypeID)) AS BIGINT)
UNION ALL
SELECT 'fk_readings_plot_labels', CAST((SELECT count(*) FROM readings c WHERE c.plotLabelID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM plot_labels p WHERE p.plotLabelID = c.plotLabelID)) AS BIGINT)
UNION ALL
SELECT 'fk_signal_status_readings', CAST((SELECT count(*) FROM signal_status c WHERE c.readingID IS NOT NULL AND c.dataMessageGUID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM readings p WHERE p.readingID = c.readingID AND p.dataMessageGUID = c.dataMessageGUID)) AS BIGINT)
UNION ALL
SELECT 'fk_battery_status_readings', CAST((SELECT count(*) FROM battery_status c WHERE c.readingID IS NOT NULL AND c.dataMessageGUID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM readings p WHERE p.readingID = c.readingID AND p.dataMessageGUID = c.dataMessageGUID)) AS BIGINT)
UNION ALL
SELECT 'fk_pending_changes_readings', CAST((SELECT count(*) FROM pending_changes c WHERE c.readingID IS NOT NULL AND c.dataMessageGUID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM readings p WHERE p.readingID = c.readingID AND p.dataMessageGUID = c.dataMessageGUID)) AS BIGINT)
UNION ALL
SELECT 'fk_sensor_voltage_readings', CAST((SELECT count(*) FROM sensor_voltage c WHERE c.readingID IS NOT NULL AND c.dataMessageGUID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM readings p WHERE p.readingID = c.readingID AND p.dataMessageGUID = c.dataMessageGUID)) AS BIGINT)
UNION ALL
SELECT 'nn_sensors_sensorID', CAST((SELECT count(*) FROM sensors WHERE sensorID IS NULL) AS BIGINT)
UNION ALL
SELECT 'nn_sensors_applicationID', CAST((SELECT count(*) FROM sensors WHERE applicationID IS NULL) AS BIGINT)
UNION ALL
SELECT 'nn_sensors_networkID', CAST((SELECT count(*) FROM sensors WHERE networkID IS NULL) AS BIGINT)
UNION ALL
SELECT 'nn_data_types_dataTypeID', CAST((SELECT count(*) FROM data_types WHERE dataTypeID IS NULL) AS BIGINT)
UNION ALL
SELECT 'nn_data_types_dataType', CAST((SELECT count(*) FROM data_types WHERE dataType IS NULL) AS BIGINT)
UNION ALL
SELECT 'nn_plot_labels_plotLabelID', CAST((SELECT count(*) FROM plot_labels WHERE plotLabelID IS NULL) AS BIGINT)
UNION ALL
SELECT 'nn_plot_labels_plotLabel', CAST((SELECT count(*) FROM plot_labels WHERE plotLabel IS NULL) AS BIGINT)
UNION ALL
SELECT 'nn_readings_readingID', CAST((SELECT count(*) FROM readings WHERE readingID IS NULL) AS BIGINT)
UNION ALL
SELECT 'nn_readings_dataMessageGUID', CAST((SELECT count(*) FROM readings WHERE dataMessageGUID IS NULL) AS BIGINT)
UNION ALL
SELECT 'nn_readings_sensorID', CAST((SELECT count(*) FROM readings WHERE sensorID IS NULL) AS BIGINT)
UNION ALL
SELECT 'nn_readings_dataTypeID', CAST((SELECT count(*) FROM readings WHERE dataTypeID IS NULL) AS BIGINT)
UNION ALL
SELECT 'nn_readings_plotLabelID', CAST((SELECT count(*) FROM readings WHERE plotLabelID IS NULL) AS BIGINT)
UNION ALL
SELECT 'nn_readings_messageDate', CAST((SELECT count(*) FROM readings WHERE messageDate IS NULL) AS BIGINT)
UNION ALL
SELECT 'nn_readings_rawData', CAST((SELECT count(*) FROM readings WHERE rawData IS NULL) AS BIGINT)
UNION ALL
SELECT 'nn_readings_dataValue', CAST((SELECT count(*) FROM readings WHERE dataValue IS NULL) AS BIGINT)
UNION ALL
SELECT 'nn_readings_plotValue', CAST((SELECT count(*) FROM readings WHERE plotValue IS NULL) AS BIGINT)
UNION ALL
SELECT 'nn_signal_status_readingID', CAST((SELECT count(*) FROM signal_status WHERE readingID IS NULL) AS BIGINT)
UNION ALL
SELECT 'nn_signal_status_dataMessageGUID', CAST((SELECT count(*) FROM signal_status WHERE dataMessageGUID IS NULL) AS BIGINT)
UNION ALL
SELECT 'nn_battery_status_readingID', CAST((SELECT count(*) FROM battery_status WHERE readingID IS NULL) AS BIGINT)
UNION ALL
SELECT 'nn_battery_status_dataMessageGUID', CAST((SELECT count(*) FROM battery_status WHERE dataMessageGUID IS NULL) AS BIGINT)
UNION ALL
SELECT 'nn_pending_changes_readingID', CAST((SELECT count(*) FROM pending_changes WHERE readingID IS NULL) AS BIGINT)
UNION ALL
SELECT 'nn_pending_changes_dataMessageGUID', CAST((SELECT count(*) FROM pending_changes WHERE dataMessageGUID IS NULL) AS BIGINT)
UNION ALL
SELECT 'nn_sensor_voltage_readingID', CAST((SELECT count(*) FROM sensor_voltage WHERE readingID IS NULL) AS BIGINT)
UNION ALL
SELECT 'nn_sensor_voltage_dataMessageGUID', CAST((SELECT count(*) FROM sensor_voltage WHERE dataMessageGUID IS NULL) AS BIGINT)
