WITH shared AS (
    SELECT calendar_date, day_of_week FROM readings
    INTERSECT SELECT calendar_date, day_of_week FROM timed_accidents
)
SELECT day_of_week, hour_of_day, shared_days, coalesce(n, 0) AS accident_count,
       coalesce(n, 0) / shared_days AS accidents_per_day, avg_road_temp, avg_air_temp
FROM (SELECT day_of_week, count(*) AS shared_days, unnest(range(24))::INT AS hour_of_day
      FROM shared GROUP BY day_of_week)
LEFT JOIN (SELECT day_of_week, hour_of_day, count(*) AS n
           FROM timed_accidents SEMI JOIN shared USING (calendar_date) GROUP BY ALL)
USING (day_of_week, hour_of_day)
LEFT JOIN (SELECT day_of_week, hour_of_day, avg(road) AS avg_road_temp, avg(air) AS avg_air_temp
           FROM readings SEMI JOIN shared USING (calendar_date) GROUP BY ALL)
USING (day_of_week, hour_of_day)
