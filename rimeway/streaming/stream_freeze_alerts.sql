WITH triggers AS (
    SELECT *, date_time > lag(date_time) OVER (PARTITION BY station_name ORDER BY date_time)
                          + INTERVAL 90 MINUTES AS opens
    FROM timed_readings WHERE station_name IS NOT NULL AND isfinite(road) AND road <= 32
)
SELECT station_name, min(date_time) AS raised_at, max(date_time) AS last_trigger_at,
       count(*) AS trigger_count, min(road) AS min_road_temp
FROM (SELECT *, sum(if(opens, 1, 0)) OVER (PARTITION BY station_name ORDER BY date_time) AS alert
      FROM triggers)
GROUP BY station_name, alert
