SELECT cell_y, cell_x, sum(n) OVER (PARTITION BY cell_y, cell_x)::BIGINT AS accident_count,
       day_of_week AS peak_day_of_week, hour_of_day AS peak_hour_of_day, n AS peak_count
FROM (SELECT floor(latitude * 100)::INT AS cell_y, floor(longitude * 100)::INT AS cell_x,
             day_of_week, hour_of_day, count(*) AS n
      FROM timed_accidents WHERE located GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY cell_y, cell_x
                           ORDER BY n DESC, day_of_week, hour_of_day) = 1
