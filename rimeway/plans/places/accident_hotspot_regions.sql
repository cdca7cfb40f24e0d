WITH RECURSIVE dense AS (
    SELECT floor(latitude * 1000)::INT AS cell_y, floor(longitude * 1000)::INT AS cell_x,
           count(*) AS accident_count
    FROM all_accidents WHERE located GROUP BY ALL HAVING count(*) >= 5
),
reached(cell_y, cell_x, y, x, n) AS (
    SELECT cell_y, cell_x, cell_y, cell_x, accident_count FROM dense
    UNION
    SELECT r.cell_y, r.cell_x, d.cell_y, d.cell_x, d.accident_count
    FROM reached r
    JOIN dense d ON d.cell_y BETWEEN r.y - 1 AND r.y + 1 AND d.cell_x BETWEEN r.x - 1 AND r.x + 1
)
SELECT cell_y, cell_x, accident_count, min(y) AS region_y, first(x ORDER BY y, x) AS region_x,
       count(*) AS region_cells, sum(n)::BIGINT AS region_accidents
FROM dense JOIN reached USING (cell_y, cell_x) GROUP BY ALL
