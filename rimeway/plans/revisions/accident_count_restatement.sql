WITH winners AS (
    SELECT * FROM accident_updates WHERE event_id <> ''
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY batch_no DESC, update_id DESC) = 1
),
reports AS (
    SELECT a.date_text, true AS in_old, w.event_id IS NULL AS in_new
    FROM accidents a LEFT JOIN winners w ON a.event_id = w.event_id
    UNION ALL
    SELECT date_text, false, true FROM winners WHERE NOT withdrawn
),
timed AS (
    SELECT *,
           try_cast(lpad(f.y, 4, '0') || '-' || f.m || '-' || f.d || ' ' || lpad(f.h, 2, '0') || ':'
                    || lpad(f.min, 2, '0') || ':00' AS TIMESTAMP) AS event_time
    FROM (SELECT *, regexp_extract(date_text,
                                   '^(\d\d?)/(\d\d?)/(\d{1,4}) 0*(1?\d|2[0-3]):0*([1-5]?\d)$',
                                   ['m', 'd', 'y', 'h', 'min']) AS f
          FROM reports)
)
SELECT isodow(event_time)::INT AS day_of_week, hour(event_time)::INT AS hour_of_day,
       count(*) FILTER (in_old) AS old_count, count(*) FILTER (NOT in_new) AS rows_removed,
       count(*) FILTER (NOT in_old) AS rows_added, count(*) FILTER (in_new) AS new_count
FROM timed WHERE event_time IS NOT NULL GROUP BY ALL
