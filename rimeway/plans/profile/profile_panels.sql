SELECT metric, hour_of_day,
       max(value) FILTER (day_of_week = 1) AS monday,
       max(value) FILTER (day_of_week = 2) AS tuesday,
       max(value) FILTER (day_of_week = 3) AS wednesday,
       max(value) FILTER (day_of_week = 4) AS thursday,
       max(value) FILTER (day_of_week = 5) AS friday,
       max(value) FILTER (day_of_week = 6) AS saturday,
       max(value) FILTER (day_of_week = 7) AS sunday
FROM (UNPIVOT profile_2017 ON avg_air_temp, avg_road_temp, accident_count
      INTO NAME metric VALUE value)
GROUP BY ALL
