kept AS (
  SELECT readingID, dataMessageGUID, sensorID, dataTypeID, plotLabelID, messageDate, rawData, dataValue, plotValue
  FROM readings
  QUALIFY row_number() OVER (
    PARTITION BY dataMessageGUID, sensorID, dataTypeID, plotLabelID, messageDate,
      lower(rtrim(rawData, ' ')), lower(rtrim(dataValue, ' ')), lower(rtrim(plotValue, ' '))
    ORDER BY readingID, dataMessageGUID, sensorID, dataTypeID, plotLabelID, messageDate, rawData, dataValue, plotValue) = 1
)
