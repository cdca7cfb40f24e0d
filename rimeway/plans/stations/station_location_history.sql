WITH points AS (
    SELECT station_name, date_time, min(station_location) AS station_location
    FROM timed_readings SEMI JOIN sites USING (station_location)
    WHERE station_name IS NOT NULL GROUP BY ALL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY station_name ORDER BY date_time)
              - row_number() OVER (PARTITION BY station_name, station_location ORDER BY date_time)
              AS run
    FROM points
)
SELECT station_name, station_location, min(date_time) AS valid_from,
       lead(min(date_time)) OVER (PARTITION BY station_name ORDER BY min(date_time)) AS valid_to,
       count(*) AS time_count
FROM numbered GROUP BY station_name, station_location, run
