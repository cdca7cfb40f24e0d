SELECT day_of_week, hour_of_day, road_surface_temperature, air_temperature
FROM timed_readings WHERE in_2017
