SELECT measure, day_of_week, hour_of_day, count(*) AS reading_count, min(value) AS min_temp,
       quantile_cont(value, 0.1) AS p10, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.9) AS p90, max(value) AS max_temp, stddev_samp(value) AS stddev_temp
FROM (UNPIVOT readings_2017 ON road, air INTO NAME measure VALUE value)
GROUP BY ALL
