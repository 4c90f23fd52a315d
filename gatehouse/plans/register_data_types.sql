-- Data types the load adds: each (20-character) type unknown to data_types, case ignored,
-- spelled as first met; id = md5('data_types:' || lower type) as a UUID.
SELECT substr(md5('data_types:' || k), 1, 8) || '-' || substr(md5('data_types:' || k), 9, 4) || '-'
       || substr(md5('data_types:' || k), 13, 4) || '-' || substr(md5('data_types:' || k), 17, 4) || '-'
       || substr(md5('data_types:' || k), 21, 12) AS dataTypeID,
       name AS dataType
FROM first_type_names
WHERE k NOT IN (SELECT lower(dataType) FROM data_types WHERE dataType IS NOT NULL)
