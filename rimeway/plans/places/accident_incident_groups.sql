WITH RECURSIVE links AS MATERIALIZED (
    SELECT a.event_id AS member, b.event_id AS other, b.event_time AS other_time,
           2 * 6371 * asin(least(1, sqrt(
               pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_km
    FROM accident_events a
    JOIN accident_events b ON b.event_time BETWEEN a.event_time - INTERVAL 15 MINUTES
                                               AND a.event_time + INTERVAL 15 MINUTES
    WHERE distance_km <= 0.15
),
reached(event_id, member, member_time) AS (
    SELECT event_id, event_id, event_time FROM accident_events
    UNION
    SELECT event_id, other, other_time FROM reached JOIN links USING (member)
)
SELECT event_id, min(member) AS incident_id, count(*) AS incident_size,
       min(member_time) AS incident_start
FROM reached GROUP BY ALL
