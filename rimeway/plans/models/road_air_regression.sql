WITH lines AS (
    SELECT station_name, if(min(air) < max(air), regr_slope(road, air), NULL) AS slope,
           if(min(air) < max(air), regr_intercept(road, air), NULL) AS intercept
    FROM readings GROUP BY ALL HAVING count(*) >= 30
)
SELECT station_name, count(*) AS reading_count, slope, intercept,
       sqrt(avg(pow(road - intercept - slope * air, 2))) AS rmse
FROM readings JOIN lines USING (station_name) GROUP BY ALL
