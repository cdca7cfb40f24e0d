WITH means AS (
    SELECT day_of_week, hour_of_day, avg(road) FILTER (isfinite(road)) AS avg_road_temp,
           avg(air) FILTER (isfinite(air)) AS avg_air_temp
    FROM timed_readings WHERE in_2017 GROUP BY ALL
)
SELECT day_of_week, upper(dayname(DATE '2017-01-01' + day_of_week)) AS day_name, hour_of_day,
       avg_road_temp, avg_air_temp, accident_count,
       row_number() OVER (ORDER BY day_of_week, hour_of_day)::INT AS row_position
FROM means
FULL JOIN (SELECT day_of_week, hour_of_day, count(*) AS accident_count
           FROM timed_accidents GROUP BY ALL) USING (day_of_week, hour_of_day)
WHERE day_of_week IN (SELECT day_of_week FROM means WHERE avg_road_temp IS NOT NULL)
