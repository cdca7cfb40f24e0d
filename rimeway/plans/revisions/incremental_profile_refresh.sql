WITH versions AS (SELECT DISTINCT batch_no AS version FROM condition_updates),
winners AS (
    SELECT * FROM versions JOIN condition_updates ON batch_no <= version
    WHERE record_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY version, record_id
                               ORDER BY batch_no DESC, update_id DESC) = 1
),
states AS (
    SELECT *
    FROM (SELECT *, unnest((SELECT list(version) FROM versions)) AS version FROM conditions)
    ANTI JOIN winners USING (version, record_id)
    UNION ALL BY NAME
    SELECT * FROM winners
)
SELECT version AS batch_no, isodow(date_time)::INT AS day_of_week,
       hour(date_time)::INT AS hour_of_day, count(*) AS reading_count,
       avg(road_surface_temperature) AS avg_road_temp, avg(air_temperature) AS avg_air_temp
FROM states
WHERE isfinite(road_surface_temperature) AND isfinite(air_temperature)
  AND date_time BETWEEN '2017-01-01 00:00:00' AND '2017-12-31 23:59:59'
GROUP BY ALL
