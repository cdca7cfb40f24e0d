SELECT event_id, date_text, longitude, latitude, day_of_week
FROM timed_accidents
WHERE day_of_week IN (SELECT day_of_week FROM readings
                      WHERE date_time BETWEEN '2017-01-02 00:00:00' AND '2017-01-04 23:59:59')
