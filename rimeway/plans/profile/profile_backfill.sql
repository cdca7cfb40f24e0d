WITH periods AS (
    SELECT range_name, coalesce(range_start, '-infinity') AS first_time,
           coalesce(range_end, 'infinity') AS last_time
    FROM report_ranges
),
means AS (
    SELECT range_name, day_of_week, hour_of_day,
           avg(road) AS avg_road_temp, avg(air) AS avg_air_temp
    FROM periods JOIN readings ON date_time BETWEEN first_time AND last_time GROUP BY ALL
),
counts AS (
    SELECT range_name, day_of_week, hour_of_day, count(*) AS accident_count
    FROM periods JOIN timed_accidents ON event_time BETWEEN first_time AND last_time
    SEMI JOIN means USING (range_name, day_of_week)
    GROUP BY ALL
)
SELECT range_name, day_of_week, upper(dayname(DATE '2017-01-01' + day_of_week)) AS day_name,
       hour_of_day, avg_road_temp, avg_air_temp, accident_count
FROM means FULL JOIN counts USING (range_name, day_of_week, hour_of_day)
