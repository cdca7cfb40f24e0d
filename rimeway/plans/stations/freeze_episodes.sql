WITH marked AS (
    SELECT *, lead(date_time) OVER w AS next_time,
           lag(road_temp) OVER w <= 32
               AND date_time <= lag(date_time) OVER w + INTERVAL 2 HOURS AS continues
    FROM road_points WINDOW w AS (PARTITION BY station_name ORDER BY date_time)
),
numbered AS (
    SELECT *,
           sum(if(continues, 0, 1)) OVER (PARTITION BY station_name ORDER BY date_time) AS episode
    FROM marked WHERE road_temp <= 32
)
SELECT station_name, min(date_time) AS episode_start, max(date_time) AS episode_end,
       count(*) AS point_count, min(road_temp) AS min_road_temp,
       if(max(next_time) > episode_end AND max(next_time) <= episode_end + INTERVAL 2 HOURS,
          max(next_time), NULL) AS thawed_at
FROM numbered GROUP BY station_name, episode
