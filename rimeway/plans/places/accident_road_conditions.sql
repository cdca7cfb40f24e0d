WITH moments AS (
    SELECT station_location, latitude, longitude, date_time AS reading_time,
           avg(road) AS road_temp, avg(air) AS air_temp
    FROM readings JOIN sites USING (station_location) GROUP BY ALL
),
chosen AS (
    SELECT a.*, station_location, reading_time, road_temp, air_temp,
           2 * 6371 * asin(least(1, sqrt(
               pow(sin(radians(s.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(s.latitude))
                 * pow(sin(radians(s.longitude - a.longitude) / 2), 2)))) AS distance_km
    FROM (SELECT DISTINCT event_time, latitude, longitude FROM timed_accidents WHERE located) a
    JOIN moments s ON reading_time BETWEEN event_time - INTERVAL 60 MINUTES AND event_time
    WHERE distance_km <= 5
    QUALIFY row_number() OVER (PARTITION BY event_time, a.latitude, a.longitude
                               ORDER BY distance_km, station_location, reading_time DESC) = 1
)
SELECT event_id, date_text, longitude, latitude, station_location, reading_time, road_temp, air_temp
FROM timed_accidents LEFT JOIN chosen USING (event_time, latitude, longitude)
WHERE full_year
