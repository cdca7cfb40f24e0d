SELECT record_id, calendar_date AS reading_date, day_of_week, upper(dayname(date_time)) AS day_name,
       hour_of_day, road_surface_temperature, air_temperature
FROM timed_readings WHERE in_2017
