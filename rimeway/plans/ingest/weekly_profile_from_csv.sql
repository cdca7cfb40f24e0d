WITH means AS (
    SELECT isodow(date_time)::INT AS day_of_week, upper(dayname(date_time)) AS day_name,
           hour(date_time)::INT AS hour_of_day,
           avg(road_surface_temperature) AS avg_road_temp, avg(air_temperature) AS avg_air_temp
    FROM csv_conditions
    WHERE reject_reason IS NULL
      AND date_time BETWEEN '2017-01-01 00:00:00' AND '2017-12-31 23:59:59'
    GROUP BY ALL
),
counts AS (
    SELECT isodow(event_time)::INT AS day_of_week, upper(dayname(event_time)) AS day_name,
           hour(event_time)::INT AS hour_of_day, count(*) AS accident_count
    FROM csv_accidents
    WHERE reject_reason IS NULL AND isodow(event_time) IN (SELECT day_of_week FROM means)
    GROUP BY ALL
)
SELECT * FROM means FULL JOIN counts USING (day_of_week, day_name, hour_of_day)
