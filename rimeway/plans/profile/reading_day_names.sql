SELECT record_id, date_time, date_time::DATE AS calendar_date,
       isodow(date_time)::INT AS day_of_week, upper(dayname(date_time)) AS day_name
FROM conditions
