WITH held AS (
    SELECT *, least(date_time + INTERVAL 60 MINUTES,
                    lead(date_time) OVER (PARTITION BY station_name ORDER BY date_time)) AS until
    FROM road_points
),
pieces AS (
    SELECT *, date_diff('microsecond', greatest(date_time, hour_start),
                        least(until, hour_start + INTERVAL 1 HOUR)) / 3600e6 AS hours
    FROM (SELECT *, date_trunc('hour', date_time) + to_hours(unnest([0, 1])) AS hour_start
          FROM held)
)
SELECT isodow(hour_start)::INT AS day_of_week, hour(hour_start)::INT AS hour_of_day,
       sum(hours) AS station_hours, sum(hours * road_temp) / sum(hours) AS avg_road_temp
FROM pieces WHERE hours > 0 AND year(hour_start) = 2017 GROUP BY ALL
