SELECT day_of_week, hour_of_day, count(*) AS accident_count FROM timed_accidents GROUP BY ALL
