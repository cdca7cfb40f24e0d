WITH nearest AS (
    SELECT a.latitude, a.longitude, station_location,
           2 * 6371 * asin(least(1, sqrt(
               pow(sin(radians(s.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(s.latitude))
                 * pow(sin(radians(s.longitude - a.longitude) / 2), 2)))) AS distance_km
    FROM (SELECT DISTINCT latitude, longitude FROM all_accidents WHERE located) a
    JOIN sites s ON s.latitude BETWEEN a.latitude - 0.1 AND a.latitude + 0.1
    WHERE distance_km <= 10
    QUALIFY row_number() OVER (PARTITION BY a.latitude, a.longitude
                               ORDER BY distance_km, station_location) = 1
)
SELECT a.*, station_location, distance_km
FROM accidents a LEFT JOIN nearest USING (latitude, longitude)
