SELECT *
FROM (SELECT day_of_week, hour_of_day, avg(road) FILTER (isfinite(road)) AS avg_road_temp,
             avg(air) FILTER (isfinite(air)) AS avg_air_temp
      FROM timed_readings WHERE in_2017 GROUP BY ALL)
FULL JOIN (SELECT day_of_week, hour_of_day, count(*) AS accident_count
           FROM timed_accidents GROUP BY ALL) USING (day_of_week, hour_of_day)
