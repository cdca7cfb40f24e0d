WITH covered AS (
    SELECT DISTINCT a.latitude, a.longitude, true AS is_covered
    FROM (SELECT DISTINCT latitude, longitude FROM all_accidents WHERE located) a
    JOIN sites s ON s.latitude BETWEEN a.latitude - 0.1 AND a.latitude + 0.1
    WHERE 2 * 6371 * asin(least(1, sqrt(
              pow(sin(radians(s.latitude - a.latitude) / 2), 2)
              + cos(radians(a.latitude)) * cos(radians(s.latitude))
                * pow(sin(radians(s.longitude - a.longitude) / 2), 2)))) <= 3
)
SELECT floor(latitude * 100)::INT AS cell_y, floor(longitude * 100)::INT AS cell_x,
       count(*) AS accident_count, count(*) - count(is_covered) AS uncovered_count
FROM all_accidents LEFT JOIN covered USING (latitude, longitude)
WHERE located GROUP BY ALL HAVING uncovered_count > 0
