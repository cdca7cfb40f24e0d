SELECT panel, metric, axis_label, day_of_week, day_name,
       coalesce(list({'hour_of_day': hour_of_day, 'value': value} ORDER BY hour_of_day)
                FILTER (value IS NOT NULL), []) AS points
FROM (
    SELECT 1 AS panel, 'avg_air_temp' AS metric, 'Air Temperature (Fahrenheit)' AS axis_label,
           avg_air_temp AS value, * FROM profile_2017
    UNION ALL
    SELECT 2, 'avg_road_temp', 'Road Temperature (Fahrenheit)', avg_road_temp, * FROM profile_2017
    UNION ALL
    SELECT 3, 'accident_count', 'Number of Accidents', accident_count, * FROM profile_2017
)
GROUP BY ALL
