SELECT translate(trim(event_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
           AS event_key,
       count(*) AS report_count, count(DISTINCT [date_text]) AS time_versions,
       count(DISTINCT [longitude, latitude]) AS place_versions,
       time_versions > 1 OR place_versions > 1 AS conflicting
FROM accidents WHERE event_key <> '' GROUP BY event_key HAVING count(*) > 1
