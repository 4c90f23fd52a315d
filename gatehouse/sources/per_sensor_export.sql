-- Readings report rows with a sensor name, dates as text, as the per-sensor export reads back.
SELECT s.sensorName, strftime(r.messageDate, '%Y-%m-%d %H:%M:%S') AS messageDate, r.rawData, r.dataValue,
       d.dataType, r.plotValue, p.plotLabel
FROM readings r
JOIN sensors s ON r.sensorID = s.sensorID
JOIN data_types d ON r.dataTypeID = d.dataTypeID
JOIN plot_labels p ON r.plotLabelID = p.plotLabelID
WHERE s.sensorName IS NOT NULL
