-- Air-quality messages padded and reordered; three-part microgram types widened.
SELECT delivery_id, msg_pos, rawData, dataValue, dataType, plotLabels FROM repaired_messages
