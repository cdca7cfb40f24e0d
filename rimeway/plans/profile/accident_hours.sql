SELECT event_id, date_text,
       if(regexp_full_match(hour_text, '\d+'), try_cast(hour_text AS INT), NULL) AS hour_of_day
FROM (SELECT *, regexp_extract(regexp_extract(date_text, '^[^:]*:'), ' (.*):', 1) AS hour_text
      FROM accidents)
