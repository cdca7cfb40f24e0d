SELECT record_id, date_time, date_time::DATE AS calendar_date, isodow(date_time)::INT AS day_of_week
FROM conditions
