SELECT longitude, latitude, count(*) AS estimated_count,
       sum(count(*)) OVER ()::BIGINT AS total_count
FROM accidents WHERE isfinite(longitude) AND isfinite(latitude)
GROUP BY longitude, latitude
QUALIFY estimated_count * 500 >= total_count
