-- One reading per duplicate group: the one with the smallest readingID.
SELECT readingID, dataMessageGUID, sensorID, dataTypeID, plotLabelID, messageDate,
       rawData, dataValue, plotValue
FROM (
  SELECT r.*, row_number() OVER (
           PARTITION BY dataMessageGUID, sensorID, dataTypeID, plotLabelID, messageDate,
                        lower(rtrim(rawData)), lower(rtrim(dataValue)), lower(rtrim(plotValue))
           ORDER BY readingID) AS rownum
  FROM readings r
) t
WHERE rownum = 1
