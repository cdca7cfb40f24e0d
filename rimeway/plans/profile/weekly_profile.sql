SELECT *, row_number() OVER (ORDER BY day_of_week, hour_of_day)::INT AS row_position
FROM profile_2017
