WITH days AS (
    SELECT calendar_date, coalesce(accidents, 0) AS accidents, total, n
    FROM (SELECT range::DATE AS calendar_date
          FROM range(DATE '2015-12-01', DATE '2018-01-01', INTERVAL 1 DAY))
    LEFT JOIN (SELECT calendar_date, sum(road) AS total, count(*) AS n FROM readings GROUP BY ALL)
    USING (calendar_date)
    LEFT JOIN (SELECT calendar_date, count(*) AS accidents FROM timed_accidents GROUP BY ALL)
    USING (calendar_date)
)
SELECT calendar_date, accidents AS accident_count, total / n AS avg_road_temp,
       (sum(accidents) OVER this_week)::BIGINT AS accidents_7d,
       sum(total) OVER this_week / sum(n) OVER this_week AS road_temp_7d,
       (sum(accidents) OVER prior_week)::BIGINT AS prior_accidents_7d,
       sum(total) OVER prior_week / sum(n) OVER prior_week AS prior_road_temp_7d
FROM days
WINDOW this_week AS (ORDER BY calendar_date ROWS 6 PRECEDING),
       prior_week AS (ORDER BY calendar_date ROWS BETWEEN 370 PRECEDING AND 364 PRECEDING)
QUALIFY year(calendar_date) = 2017
