-- Every refused delivery with the first check it failed.
SELECT delivery_id, reason FROM acceptance WHERE reason IS NOT NULL
