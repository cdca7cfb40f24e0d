WITH pairs AS (
    SELECT a.event_id, a.event_time, b.event_id AS forerunner,
           date_diff('minute', b.event_time, a.event_time)::INT AS minutes,
           2 * 6371 * asin(least(1, sqrt(
               pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_km
    FROM accident_events a
    JOIN accident_events b
      ON b.event_time < a.event_time AND b.event_time >= a.event_time - INTERVAL 60 MINUTES
)
SELECT event_id, event_time, count(*) AS forerunner_count,
       first(forerunner ORDER BY minutes, forerunner) AS latest_forerunner,
       min(minutes) AS minutes_after
FROM pairs WHERE distance_km <= 0.5 GROUP BY ALL
