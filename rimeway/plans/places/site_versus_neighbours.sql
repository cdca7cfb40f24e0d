WITH hourly AS (
    SELECT station_location, month_start, hour_start, avg(air) AS air FROM readings GROUP BY ALL
),
neighbours AS (
    SELECT a.station_location, b.station_location AS other,
           2 * 6371 * asin(least(1, sqrt(
               pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_km
    FROM sites a JOIN sites b ON b.latitude BETWEEN a.latitude - 0.1 AND a.latitude + 0.1
    WHERE a.station_location <> b.station_location AND distance_km <= 10
),
compared AS (
    SELECT own.*, median(theirs.air) AS around
    FROM hourly own
    JOIN neighbours USING (station_location)
    JOIN hourly theirs ON theirs.station_location = other AND theirs.hour_start = own.hour_start
    GROUP BY ALL HAVING count(*) >= 3
)
SELECT station_location, month_start, count(*) AS compared_hours, avg(air) AS site_air_temp,
       avg(around) AS neighbour_air_temp
FROM compared GROUP BY ALL
