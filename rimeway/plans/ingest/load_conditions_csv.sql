SELECT object_key, station_name, station_location, date_time, record_id,
       road_surface_temperature, air_temperature
FROM csv_conditions WHERE reject_reason IS NULL
