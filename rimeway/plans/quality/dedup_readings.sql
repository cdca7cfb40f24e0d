SELECT station_name, station_location, date_time, record_id, road_surface_temperature,
       air_temperature, count(*) OVER (PARTITION BY station_name, date_time) AS copies
FROM readings WHERE station_name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY station_name, date_time
    ORDER BY record_id DESC NULLS LAST, road DESC, air DESC, station_location DESC NULLS LAST) = 1
