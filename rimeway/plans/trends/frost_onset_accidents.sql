WITH observed AS (
    SELECT *, 2 * freezing_count >= reading_count AS freezing,
           avg(accident_count) OVER (PARTITION BY day_of_week, hour_of_day) AS usual
    FROM hours_2017 WHERE reading_count > 0
),
onsets AS (
    SELECT hour_start AS onset FROM observed
    QUALIFY freezing AND 6 = count(*) FILTER (NOT freezing) OVER (
        ORDER BY hour_start RANGE BETWEEN INTERVAL 6 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING)
)
SELECT date_diff('hour', onset, hour_start)::INT AS hours_since_onset, count(*) AS observed_hours,
       sum(accident_count)::BIGINT AS accident_count, sum(usual) AS expected_accidents,
       sum(accident_count) / nullif(sum(usual), 0) AS rate_ratio
FROM onsets
JOIN observed ON hour_start BETWEEN onset - INTERVAL 6 HOURS AND onset + INTERVAL 12 HOURS
GROUP BY ALL
