-- Every landed delivery, as the archive reads back.
SELECT delivery_id, body FROM deliveries
