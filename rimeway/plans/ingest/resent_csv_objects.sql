WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY feed, object_key) AS record_count FROM csv_records
),
owned AS (
    SELECT *, first_value(object_key) OVER (PARTITION BY feed, line_text
                                            ORDER BY record_count DESC, object_key) AS original_key
    FROM sized
)
SELECT feed, object_key, original_key, record_count, count(*) AS repeated_count
FROM owned WHERE original_key <> object_key
GROUP BY ALL HAVING 2 * count(*) >= record_count
