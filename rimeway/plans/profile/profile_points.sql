SELECT metric, day_of_week, hour_of_day, value::DOUBLE AS value
FROM (UNPIVOT profile_2017 ON avg_air_temp, avg_road_temp, accident_count
      INTO NAME metric VALUE value)
