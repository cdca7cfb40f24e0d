SELECT station_name, hour_start, count(*) AS reading_count, avg(road) AS avg_road_temp,
       avg(air) AS avg_air_temp, min(road) AS min_road_temp
FROM readings WHERE station_name IS NOT NULL GROUP BY ALL
