SELECT station_name, day_of_week, hour_of_day, count(*) AS reading_count,
       avg(road) AS avg_road_temp, avg(air) AS avg_air_temp,
       any_value(p.avg_road_temp) AS pooled_road_temp, any_value(p.avg_air_temp) AS pooled_air_temp
FROM readings_2017 JOIN profile_2017 p USING (day_of_week, hour_of_day)
WHERE station_name IS NOT NULL GROUP BY ALL
