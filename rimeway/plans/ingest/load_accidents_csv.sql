SELECT object_key, event_id, date_text, longitude, latitude,
       isodow(event_time)::INT AS day_of_week, hour(event_time)::INT AS hour_of_day
FROM csv_accidents WHERE reject_reason IS NULL
