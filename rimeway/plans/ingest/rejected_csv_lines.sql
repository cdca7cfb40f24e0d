SELECT feed, object_key, line_no, line_text, reject_reason
FROM (SELECT * FROM csv_conditions UNION ALL BY NAME SELECT * FROM csv_accidents)
WHERE reject_reason IS NOT NULL
