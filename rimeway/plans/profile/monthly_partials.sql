SELECT month_start, day_of_week, hour_of_day,
       sum(road) FILTER (isfinite(road)) AS road_sum, count(*) FILTER (isfinite(road)) AS road_n,
       sum(air) FILTER (isfinite(air)) AS air_sum, count(*) FILTER (isfinite(air)) AS air_n
FROM timed_readings GROUP BY ALL
