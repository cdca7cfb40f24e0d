SELECT (floor(round(avg_road_temp, 6) / 5) * 5)::BIGINT AS band_low, count(*) AS observed_hours,
       sum(accident_count)::BIGINT AS accident_count, avg(accident_count) AS accidents_per_hour,
       sum(usual) AS expected_accidents
FROM (SELECT *, avg(accident_count) OVER (PARTITION BY day_of_week, hour_of_day) AS usual
      FROM hours_2017 WHERE reading_count > 0)
GROUP BY ALL
