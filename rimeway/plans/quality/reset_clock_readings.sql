WITH blocks AS (
    SELECT floor(record_id / 100) AS id_block,
           list(date_time ORDER BY date_time)[count(*) // 2 + 1] AS estimated_time
    FROM (SELECT record_id, max(date_time) AS date_time FROM timed_readings GROUP BY ALL)
    GROUP BY id_block
)
SELECT conditions.*, estimated_time
FROM conditions JOIN blocks ON id_block = floor(record_id / 100)
WHERE date_time IS NULL OR date_time < estimated_time - INTERVAL 1825 DAYS
