SELECT record_id, date_time, hour(date_time)::INT AS hour_of_day FROM conditions
