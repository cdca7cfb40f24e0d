SELECT *, sum(violations) OVER () = 0 AS publishable
FROM (
    SELECT 'reading_time' AS rule_name, count(*) AS rows_checked,
           count(*) - count(date_time) AS violations
    FROM conditions
    UNION ALL
    SELECT 'reading_measures', count(*), count(*) - (SELECT count(*) FROM readings_2017)
    FROM timed_readings WHERE in_2017
    UNION ALL
    SELECT 'accident_time', count(*), count(*) - count(event_time) FROM all_accidents
    UNION ALL
    SELECT 'accident_weekday', count(*),
           count(*) FILTER (day_of_week NOT IN (SELECT day_of_week FROM readings_2017))
    FROM timed_accidents
)
