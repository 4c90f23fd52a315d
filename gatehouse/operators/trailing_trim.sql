-- rawData without its last four characters for sensor names starting with 'av'.
SELECT delivery_id, msg_pos, sensorName, rawData FROM trimmed_messages
