WITH
-- The rows that count, shared by the statements beside the jobs.
timed_readings AS (
    SELECT *, road_surface_temperature AS road, air_temperature AS air,
           isodow(date_time)::INT AS day_of_week, hour(date_time)::INT AS hour_of_day,
           month(date_time)::INT AS month_of_year, date_time::DATE AS calendar_date,
           date_trunc('month', date_time)::DATE AS month_start,
           date_trunc('hour', date_time) AS hour_start,
           date_time BETWEEN '2017-01-01 00:00:00' AND '2017-12-31 23:59:59' AS in_2017
    FROM conditions WHERE date_time IS NOT NULL
),
readings AS (SELECT * FROM timed_readings WHERE isfinite(road) AND isfinite(air)),
readings_2017 AS (SELECT * FROM readings WHERE in_2017),
road_points AS (
    SELECT station_name, date_time, min(road) AS road_temp
    FROM timed_readings WHERE station_name IS NOT NULL AND isfinite(road) GROUP BY ALL
),
sites AS (
    SELECT * FROM (
        SELECT DISTINCT station_location,
               try_cast(regexp_extract(station_location, '\((.*),', 1) AS DOUBLE) AS latitude,
               try_cast(regexp_extract(station_location, ' (.*)\)', 1) AS DOUBLE) AS longitude
        FROM conditions
        WHERE regexp_full_match(station_location, '\(-?\d+(\.\d+)?, -?\d+(\.\d+)?\)')
    )
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
),

-- Accident times.
accident_fields AS (
    SELECT *, regexp_extract(date_text, '^(\d\d?)/(\d\d?)/(\d{1,4}) 0*(1?\d|2[0-3]):0*([1-5]?\d)$',
                             ['m', 'd', 'y', 'h', 'min']) AS f
    FROM accidents
),
all_accidents AS (
    SELECT * EXCLUDE (f),
           try_cast(lpad(f.y, 4, '0') || '-' || f.m || '-' || f.d || ' ' || lpad(f.h, 2, '0') || ':'
                    || lpad(f.min, 2, '0') || ':00' AS TIMESTAMP) AS event_time,
           length(f.y) = 4 AS full_year,
           abs(latitude) <= 90 AND abs(longitude) <= 180
               AND (latitude <> 0 OR longitude <> 0) AS located
    FROM accident_fields
),
timed_accidents AS (
    SELECT *, isodow(event_time)::INT AS day_of_week, hour(event_time)::INT AS hour_of_day,
           month(event_time)::INT AS month_of_year, event_time::DATE AS calendar_date,
           date_trunc('hour', event_time) AS hour_start
    FROM all_accidents WHERE event_time IS NOT NULL
),
accidents_2017 AS (SELECT * FROM timed_accidents WHERE year(event_time) = 2017),
accident_events AS (
    SELECT event_id, event_time, latitude, longitude
    FROM timed_accidents WHERE event_id <> '' AND located AND full_year
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_time, latitude, longitude) = 1
),

-- Results that several jobs build on.
profile_2017 AS (
    SELECT day_of_week, upper(dayname(DATE '2017-01-01' + day_of_week)) AS day_name, hour_of_day,
           avg_road_temp, avg_air_temp, accident_count
    FROM (SELECT day_of_week, hour_of_day, avg(road) AS avg_road_temp, avg(air) AS avg_air_temp
          FROM readings_2017 GROUP BY ALL)
    FULL JOIN (SELECT day_of_week, hour_of_day, count(*) AS accident_count FROM timed_accidents
               WHERE day_of_week IN (SELECT day_of_week FROM readings_2017) GROUP BY ALL)
    USING (day_of_week, hour_of_day)
),
hours_2017 AS (
    SELECT hour_start, isodow(hour_start)::INT AS day_of_week, hour(hour_start)::INT AS hour_of_day,
           coalesce(r.n, 0) AS reading_count, coalesce(r.stations, 0) AS station_count,
           r.avg_road_temp, r.avg_air_temp, r.freezing_count, coalesce(a.n, 0) AS accident_count
    FROM range(TIMESTAMP '2017-01-01', TIMESTAMP '2018-01-01', INTERVAL 1 HOUR) AS t(hour_start)
    LEFT JOIN (SELECT hour_start, count(*) AS n, count(DISTINCT station_name) AS stations,
                      avg(road) AS avg_road_temp, avg(air) AS avg_air_temp,
                      count(*) FILTER (road <= 32) AS freezing_count
               FROM readings_2017 GROUP BY ALL) r USING (hour_start)
    LEFT JOIN (SELECT hour_start, count(*) AS n FROM accidents_2017 GROUP BY ALL) a
    USING (hour_start)
),

-- The CSV feeds.
csv_records AS NOT MATERIALIZED (
    SELECT *, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
    ) AS f
    FROM (SELECT 'conditions' AS feed, * FROM condition_lines
          UNION ALL SELECT 'accidents', * FROM accident_lines)
    WHERE line_no <> 1 AND trim(line_text) <> ''
),
csv_numbers AS NOT MATERIALIZED (
    SELECT *, list_transform(f, lambda field: if(
        regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(field AS DOUBLE)),
        try_cast(field AS DOUBLE), NULL)) AS numbers
    FROM csv_records
),
csv_conditions AS (
    SELECT feed, object_key, line_no, line_text, f[1] AS station_name, f[2] AS station_location,
           if(regexp_full_match(f[3], '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?'),
              try_cast(f[3][:26] AS TIMESTAMP), NULL) AS date_time,
           if(regexp_full_match(f[4], '[+-]?\d+'), try_cast(f[4] AS BIGINT), NULL) AS record_id,
           numbers[5] AS road_surface_temperature, numbers[6] AS air_temperature,
           (f[3] IS NOT NULL AND date_time IS NULL) OR (f[4] IS NOT NULL AND record_id IS NULL)
               OR (f[5] IS NOT NULL AND numbers[5] IS NULL)
               OR (f[6] IS NOT NULL AND numbers[6] IS NULL) AS malformed,
           CASE WHEN malformed THEN 'malformed_field'
                WHEN numbers[5] IS NULL OR numbers[6] IS NULL THEN 'null_measure'
                WHEN date_time IS NULL THEN 'bad_time' END AS reject_reason
    FROM csv_numbers WHERE feed = 'conditions'
),
csv_accidents AS (
    SELECT feed, object_key, line_no, line_text, f[1] AS event_id, f[2] AS date_text,
           numbers[3] AS longitude, numbers[4] AS latitude,
           try_cast(lpad(t.y, 4, '0') || '-' || t.m || '-' || t.d || ' ' || lpad(t.h, 2, '0') || ':'
                    || lpad(t.min, 2, '0') || ':00' AS TIMESTAMP) AS event_time,
           (f[3] IS NOT NULL AND longitude IS NULL)
               OR (f[4] IS NOT NULL AND latitude IS NULL) AS malformed,
           CASE WHEN malformed THEN 'malformed_field'
                WHEN event_time IS NULL THEN 'bad_time' END AS reject_reason
    FROM (SELECT *, regexp_extract(f[2], '^(\d\d?)/(\d\d?)/(\d{1,4}) 0*(1?\d|2[0-3]):0*([1-5]?\d)$',
                                   ['m', 'd', 'y', 'h', 'min']) AS t
          FROM csv_numbers WHERE feed = 'accidents')
)
