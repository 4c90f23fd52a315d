-- Plot values summed per sensor for three (data type, plot label) pairs; non-numbers ignored.
WITH report AS (
  SELECT s.sensorName, d.dataType, p.plotLabel,
         CASE WHEN isnan(TRY_CAST(r.plotValue AS DOUBLE)) THEN NULL
              ELSE TRY_CAST(r.plotValue AS DOUBLE) END AS v
  FROM readings r
  JOIN sensors s ON r.sensorID = s.sensorID
  JOIN data_types d ON r.dataTypeID = d.dataTypeID
  JOIN plot_labels p ON r.plotLabelID = p.plotLabelID
  WHERE s.sensorName IS NOT NULL AND d.dataType IS NOT NULL AND p.plotLabel IS NOT NULL
)
SELECT sensorName,
       sum(CASE WHEN dataType = 'TemperatureData' AND plotLabel = 'Celsius' THEN v END)
         AS plotValue__TemperatureData__Celsius,
       sum(CASE WHEN dataType = 'Micrograms' AND plotLabel = 'PM2.5' THEN v END)
         AS plotValue__Micrograms__PM2_5,
       sum(CASE WHEN dataType = 'PPM' AND plotLabel = 'Instantaneous' THEN v END)
         AS plotValue__PPM__Instantaneous
FROM report
GROUP BY sensorName
