SELECT *, median(road_temp) OVER five AS local_median
FROM road_points
WINDOW five AS (PARTITION BY station_name ORDER BY date_time
                ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
QUALIFY count(*) OVER five = 5 AND round(abs(road_temp - local_median), 6) > 10
