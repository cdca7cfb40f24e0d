SELECT cell_y, cell_x, window_start, count(*) AS accident_count
FROM (SELECT floor(latitude * 10)::INT AS cell_y, floor(longitude * 10)::INT AS cell_x,
             event_time - to_minutes(minute(event_time) % 15 + unnest([0, 15, 30, 45]))
                 AS window_start
      FROM timed_accidents WHERE located AND full_year)
GROUP BY ALL HAVING count(*) >= 4
