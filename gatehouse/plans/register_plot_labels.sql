-- Plot labels the load adds: each (20-character) label unknown to plot_labels, case ignored,
-- spelled as first met; id = md5('plot_labels:' || lower label) as a UUID.
SELECT substr(md5('plot_labels:' || k), 1, 8) || '-' || substr(md5('plot_labels:' || k), 9, 4) || '-'
       || substr(md5('plot_labels:' || k), 13, 4) || '-' || substr(md5('plot_labels:' || k), 17, 4) || '-'
       || substr(md5('plot_labels:' || k), 21, 12) AS plotLabelID,
       name AS plotLabel
FROM first_label_names
WHERE k NOT IN (SELECT lower(plotLabel) FROM plot_labels WHERE plotLabel IS NOT NULL)
