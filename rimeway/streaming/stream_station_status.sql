SELECT station_name, date_time AS last_time, road AS road_temp, air AS air_temp,
       count(*) OVER (PARTITION BY station_name) AS reading_count,
       date_time + INTERVAL 3 HOURS < max(date_time) OVER () AS silent
FROM readings WHERE station_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_name ORDER BY date_time DESC, road, air) = 1
