-- Readings after the first (by readingID) of each duplicate group, with their rank.
SELECT readingID, dataMessageGUID, sensorID, dataTypeID, plotLabelID, messageDate,
       rawData, dataValue, plotValue, rownum
FROM (
  SELECT r.*, CAST(row_number() OVER (
           PARTITION BY dataMessageGUID, sensorID, dataTypeID, plotLabelID, messageDate,
                        lower(rtrim(rawData)), lower(rtrim(dataValue)), lower(rtrim(plotValue))
           ORDER BY readingID) AS INTEGER) AS rownum
  FROM readings r
) t
WHERE rownum > 1
