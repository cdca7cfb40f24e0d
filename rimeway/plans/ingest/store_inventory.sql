SELECT feed, object_key, count(*) AS record_count, count(*) FILTER (malformed) AS malformed_count
FROM (SELECT feed, object_key, malformed FROM csv_conditions
      UNION ALL SELECT feed, object_key, malformed FROM csv_accidents)
GROUP BY ALL
