-- The readings report, newest first.
SELECT s.sensorName, r.messageDate, r.rawData, r.dataValue, d.dataType, r.plotValue, p.plotLabel
FROM readings r
JOIN sensors s ON r.sensorID = s.sensorID
JOIN data_types d ON r.dataTypeID = d.dataTypeID
JOIN plot_labels p ON r.plotLabelID = p.plotLabelID
ORDER BY r.messageDate DESC
