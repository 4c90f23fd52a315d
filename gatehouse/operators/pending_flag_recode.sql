-- The pending-change flag of each measurement row as '1'/'0'.
SELECT delivery_id, msg_pos, token_pos, pendingChange FROM recoded_rows
