WITH written AS (
    SELECT regexp_extract(date_text,
               '^(0?[1-9]|1[0-2])/(0?[1-9]|[12]\d|3[01])/(\d{1,9}) (0*\d\d?):(0*[1-5]?\d)$',
               ['m', 'd', 'y', 'h', 'min']) AS f
    FROM accidents
),
numbers AS (
    -- The calendar repeats every 400 years.
    SELECT make_date(try_cast(f.y AS INT) % 400 + 400, try_cast(f.m AS INT), 1) AS first_day,
           try_cast(f.d AS INT) AS day, f.h AS hour_text, try_cast(f.h AS INT) AS hour_of_day,
           try_cast(f.min AS INT) AS minute
    FROM written
)
SELECT isodow(least(first_day + day - 1, last_day(first_day)) + hour_of_day // 24)::INT
           AS day_of_week,
       hour_text, hour_of_day, count(*) AS accident_count
FROM numbers WHERE hour_of_day < 24 OR (hour_of_day = 24 AND minute = 0) GROUP BY ALL
