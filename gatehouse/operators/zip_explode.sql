-- The five packed fields split into aligned rows, one per list position.
SELECT delivery_id, msg_pos, token_pos, rawData, dataValue, dataType, plotValues, plotLabels FROM split_rows
