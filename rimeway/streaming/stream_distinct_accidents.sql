SELECT DISTINCT * FROM accidents
