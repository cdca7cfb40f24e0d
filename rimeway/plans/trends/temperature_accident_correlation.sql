WITH wanted AS (
    SELECT measure, unnest(range(13))::INT AS lag_hours FROM (VALUES ('road'), ('air')) m(measure)
),
pairs AS (
    SELECT measure, date_diff('hour', earlier.hour_start, later.hour_start)::INT AS lag_hours,
           later.day_of_week, later.hour_of_day, x, later.accident_count AS y
    FROM (UNPIVOT (SELECT hour_start, avg_road_temp AS road, avg_air_temp AS air FROM hours_2017)
          ON road, air INTO NAME measure VALUE x) earlier
    JOIN hours_2017 later
      ON later.hour_start BETWEEN earlier.hour_start AND earlier.hour_start + INTERVAL 12 HOURS
),
adjusted AS (
    SELECT *, x - avg(x) OVER slot AS dx, y - avg(y) OVER slot AS dy
    FROM pairs WINDOW slot AS (PARTITION BY measure, lag_hours, day_of_week, hour_of_day)
)
SELECT measure, lag_hours, count(x) AS pair_count,
       if(least(stddev_pop(x), stddev_pop(y)) > 1e-9, corr(x, y), NULL) AS correlation,
       if(least(stddev_pop(dx), stddev_pop(dy)) > 1e-9, corr(dx, dy), NULL) AS adjusted_correlation
FROM wanted LEFT JOIN adjusted USING (measure, lag_hours)
GROUP BY ALL
