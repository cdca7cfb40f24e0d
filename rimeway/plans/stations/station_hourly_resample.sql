WITH grid AS (
    SELECT DISTINCT station_name,
           date_trunc('hour', date_time) + to_hours(unnest(range(7))) AS grid_time
    FROM road_points
)
SELECT g.station_name, grid_time,
       if(a.date_time = grid_time, a.road_temp,
          a.road_temp + (b.road_temp - a.road_temp)
                        * date_diff('microsecond', a.date_time, grid_time)
                        / date_diff('microsecond', a.date_time, b.date_time)) AS road_temp,
       a.date_time <> grid_time AS interpolated
FROM grid g
ASOF JOIN road_points a ON g.station_name = a.station_name AND grid_time >= a.date_time
ASOF JOIN road_points b ON g.station_name = b.station_name AND grid_time <= b.date_time
WHERE b.date_time <= a.date_time + INTERVAL 6 HOURS
