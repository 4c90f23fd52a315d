-- Messages of network 58947, by exact text match.
SELECT delivery_id, msg_pos, networkID FROM accepted_messages WHERE networkID = '58947'
