SELECT hour_start, reading_count, station_count, avg_road_temp, avg_air_temp, accident_count
FROM hours_2017
