SELECT month_of_year, day_of_week, hour_of_day, accident_count,
       rank() OVER (PARTITION BY month_of_year ORDER BY accident_count DESC)::INT AS peak_rank,
       accident_count / sum(accident_count) OVER (PARTITION BY month_of_year) AS share_of_month,
       avg_road_temp
FROM (SELECT month_of_year, day_of_week, hour_of_day, count(*) AS accident_count
      FROM accidents_2017 GROUP BY ALL)
LEFT JOIN (SELECT month_of_year, day_of_week, hour_of_day, avg(road) AS avg_road_temp
           FROM readings_2017 GROUP BY ALL) USING (month_of_year, day_of_week, hour_of_day)
QUALIFY peak_rank <= 5
