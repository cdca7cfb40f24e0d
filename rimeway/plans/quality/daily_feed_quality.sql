SELECT date_time::DATE AS reading_date, count(*) AS reading_count,
       count(DISTINCT station_name) AS station_count,
       count(DISTINCT hour(date_time))::INT AS hours_covered,
       count(*) - count(*) FILTER (isfinite(road_surface_temperature) AND isfinite(air_temperature))
           AS missing_measures,
       count(*) - count(station_name) AS nameless,
       count(*) - count(DISTINCT (station_name, station_location, date_time, record_id,
                                  road_surface_temperature, air_temperature)) AS repeated_rows
FROM conditions GROUP BY ALL
