SELECT *, CASE WHEN (isfinite(road_surface_temperature) AND isfinite(air_temperature)) IS NOT TRUE
               THEN 'null_measure'
               WHEN date_time IS NULL THEN 'bad_time' END AS reject_reason
FROM conditions
