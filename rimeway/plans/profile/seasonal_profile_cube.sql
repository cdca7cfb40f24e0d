SELECT coalesce(month_of_year, -1) AS month_of_year, coalesce(day_of_week, -1) AS day_of_week,
       coalesce(hour_of_day, -1) AS hour_of_day, nullif(count(road), 0) AS reading_count,
       avg(road) AS avg_road_temp, avg(air) AS avg_air_temp,
       nullif(count(event_time), 0) AS accident_count
FROM (SELECT * FROM readings_2017 UNION ALL BY NAME SELECT * FROM accidents_2017) t
GROUP BY CUBE (t.month_of_year, t.day_of_week, t.hour_of_day)
HAVING count(*) > 0
