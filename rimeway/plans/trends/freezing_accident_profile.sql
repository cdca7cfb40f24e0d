SELECT *, if(freezing_hours > 0 AND other_accidents > 0,
             (freezing_accidents / freezing_hours) / (other_accidents / other_hours), NULL)
              AS rate_ratio
FROM (
    SELECT day_of_week, hour_of_day,
           count(*) FILTER (freezing) AS freezing_hours,
           count(*) FILTER (NOT freezing) AS other_hours,
           sum(if(freezing, accident_count, 0))::BIGINT AS freezing_accidents,
           sum(if(freezing, 0, accident_count))::BIGINT AS other_accidents
    FROM (SELECT *, 2 * freezing_count >= reading_count AS freezing
          FROM hours_2017 WHERE reading_count > 0)
    GROUP BY ALL
)
