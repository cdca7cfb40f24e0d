SELECT station_name, min(date_time) AS run_start, max(date_time) AS run_end, road_temp,
       count(*) AS point_count
FROM (SELECT *, row_number() OVER (PARTITION BY station_name ORDER BY date_time)
                - row_number() OVER (PARTITION BY station_name, road_temp ORDER BY date_time) AS run
      FROM road_points)
GROUP BY station_name, road_temp, run HAVING count(*) >= 6
