WITH pairs AS (
    SELECT event_id, event_time, station_location, road,
           2 * 6371 * asin(least(1, sqrt(
               pow(sin(radians(s.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(s.latitude))
                 * pow(sin(radians(s.longitude - a.longitude) / 2), 2)))) AS distance_km
    FROM (SELECT * FROM timed_accidents WHERE event_id IS NOT NULL AND located AND full_year) a
    JOIN (SELECT * FROM timed_readings JOIN sites USING (station_location)
          WHERE isfinite(road) AND road <= 32) s
      ON date_time BETWEEN event_time - INTERVAL 60 MINUTES AND event_time
)
SELECT event_id, event_time, station_location, min(road) AS min_road_temp
FROM pairs WHERE distance_km <= 3 GROUP BY ALL
