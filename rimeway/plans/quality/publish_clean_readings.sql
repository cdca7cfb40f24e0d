WITH winners AS (
    SELECT * EXCLUDE (update_id, batch_no) FROM condition_updates WHERE record_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY batch_no DESC, update_id DESC) = 1),
corrected AS (
    SELECT lower(trim(nfc_normalize(station_name), ' ')) AS station_key, date_time, record_id,
           road_surface_temperature AS road, air_temperature AS air,
           CASE WHEN (station_key <> '' AND date_time IS NOT NULL AND isfinite(road) AND isfinite(air)) IS NOT TRUE
                THEN 'incomplete' WHEN -99.99::DOUBLE IN (road, air) THEN 'fault_value' END AS flaw
    FROM (SELECT * FROM conditions ANTI JOIN winners USING (record_id) UNION ALL BY NAME FROM winners)),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY flaw, station_key, date_time
                                 ORDER BY record_id DESC NULLS LAST, road DESC, air DESC) AS place
    FROM corrected),
series AS (
    SELECT *, count(*) OVER six = 6 AND (min(road) OVER six = max(road) OVER six
                                         OR min(air) OVER six = max(air) OVER six) AS starts_run,
           count(*) OVER five = 5 AND (round(abs(road - median(road) OVER five), 6) > 10
                                       OR round(abs(air - median(air) OVER five), 6) > 10) AS jumps
    FROM ranked WHERE flaw IS NULL AND place = 1
    WINDOW six AS (PARTITION BY station_key ORDER BY date_time ROWS BETWEEN CURRENT ROW AND 5 FOLLOWING),
           five AS (PARTITION BY station_key ORDER BY date_time ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING))
SELECT station_key, date_time, record_id, road AS road_surface_temperature, air AS air_temperature,
       CASE WHEN bool_or(starts_run) OVER (PARTITION BY station_key ORDER BY date_time ROWS 5 PRECEDING)
            THEN 'stuck' WHEN jumps THEN 'spike' ELSE 'clean' END AS verdict
FROM series
UNION ALL
SELECT station_key, date_time, record_id, road, air, coalesce(flaw, 'duplicate')
FROM ranked WHERE flaw IS NOT NULL OR place > 1
