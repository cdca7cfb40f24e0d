WITH means AS (
    SELECT station_location, day_of_week, hour_of_day,
           avg(road) AS avg_road_temp, avg(air) AS avg_air_temp
    FROM readings_2017 SEMI JOIN sites USING (station_location) GROUP BY ALL
),
nearest AS (
    SELECT a.latitude, a.longitude, station_location,
           2 * 6371 * asin(least(1, sqrt(
               pow(sin(radians(s.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(s.latitude))
                 * pow(sin(radians(s.longitude - a.longitude) / 2), 2)))) AS distance_km
    FROM (SELECT DISTINCT latitude, longitude FROM accidents_2017 WHERE located) a
    JOIN sites s ON s.latitude BETWEEN a.latitude - 0.1 AND a.latitude + 0.1
    WHERE distance_km <= 10 AND station_location IN (SELECT station_location FROM means)
    QUALIFY row_number() OVER (PARTITION BY a.latitude, a.longitude
                               ORDER BY distance_km, station_location) = 1
)
SELECT *
FROM means
FULL JOIN (SELECT station_location, day_of_week, hour_of_day, count(*) AS accident_count
           FROM accidents_2017 JOIN nearest USING (latitude, longitude) GROUP BY ALL)
USING (station_location, day_of_week, hour_of_day)
