-- Loaded names read as LIKE patterns ('%' any run, '_' one character, no escape, case ignored)
-- against the stored names of the same kind.
, incoming AS (
  SELECT DISTINCT 'sensor' AS kind, sensorName AS incoming FROM loaded_rows WHERE sensorName IS NOT NULL
  UNION
  SELECT DISTINCT 'data_type', dataType FROM loaded_rows WHERE dataType IS NOT NULL
  UNION
  SELECT DISTINCT 'plot_label', plotLabel FROM loaded_rows WHERE plotLabel IS NOT NULL
),
stored AS (
  SELECT 'sensor' AS kind, sensorID AS stored_id, sensorName AS stored_name FROM sensors WHERE sensorName IS NOT NULL
  UNION ALL
  SELECT 'data_type', dataTypeID, dataType FROM data_types WHERE dataType IS NOT NULL
  UNION ALL
  SELECT 'plot_label', plotLabelID, plotLabel FROM plot_labels WHERE plotLabel IS NOT NULL
)
SELECT i.kind, i.incoming, s.stored_id, s.stored_name
FROM incoming i JOIN stored s ON i.kind = s.kind AND lower(s.stored_name) LIKE lower(i.incoming)
