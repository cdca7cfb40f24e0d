SELECT event_id, date_text, longitude, latitude,
       strftime(event_time, '%Y-%m-%d %H:%M') AS event_time_iso,
       isodow(event_time)::INT AS day_of_week, hour(event_time)::INT AS hour_of_day
FROM all_accidents
