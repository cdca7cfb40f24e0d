SELECT station_name, date_time AS last_seen,
       lead(date_time) OVER (PARTITION BY station_name ORDER BY date_time) AS next_seen,
       date_diff('microsecond', last_seen, next_seen) / 3600e6 AS gap_hours
FROM (SELECT DISTINCT station_name, date_time FROM timed_readings WHERE station_name IS NOT NULL)
QUALIFY gap_hours > 3
