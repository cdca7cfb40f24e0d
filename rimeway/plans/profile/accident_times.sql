SELECT event_id, date_text, strftime(event_time, '%Y-%m-%d %H:%M') AS event_time_iso
FROM all_accidents
