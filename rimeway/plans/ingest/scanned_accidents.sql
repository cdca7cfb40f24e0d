SELECT object_key, event_id, date_text, longitude, latitude, malformed FROM csv_accidents
