SELECT object_key, count(*) - count(reject_reason) AS accepted_lines,
       count(reject_reason) AS rejected_lines,
       min(date_time) FILTER (reject_reason IS NULL) AS first_time,
       max(date_time) FILTER (reject_reason IS NULL) AS last_time
FROM csv_conditions GROUP BY ALL
