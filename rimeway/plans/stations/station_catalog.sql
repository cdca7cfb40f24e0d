WITH keyed AS (
    SELECT *, count(*) OVER (PARTITION BY station_key, station_name) AS name_rows,
           count(*) OVER (PARTITION BY station_key, station_location) AS location_rows
    FROM (SELECT *, lower(trim(nfc_normalize(station_name), ' ')) AS station_key FROM conditions)
    WHERE station_key <> ''
)
SELECT station_key, first(station_name ORDER BY name_rows DESC, station_name) AS display_name,
       count(DISTINCT station_name) AS spellings,
       first(station_location ORDER BY location_rows DESC, station_location)
           FILTER (station_location IS NOT NULL) AS usual_location,
       count(*) AS reading_count, min(date_time) AS first_time, max(date_time) AS last_time
FROM keyed GROUP BY ALL
