numbers AS (
  SELECT k.*, s.sensorName, t.dataType, l.plotLabel, CAST(trim(k.plotValue, ' ') AS DOUBLE) AS number
  FROM kept k JOIN sensors s USING (sensorID) JOIN data_types t USING (dataTypeID) JOIN plot_labels l USING (plotLabelID)
  WHERE regexp_full_match(trim(k.plotValue, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
)
