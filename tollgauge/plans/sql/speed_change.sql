SELECT avg(avg_speed) FILTER (src_year = 2024) AS avg_before, avg(avg_speed) FILTER (src_year = 2025) AS avg_after,
       avg_after - avg_before AS delta, 100 * delta / avg_before AS pct
FROM {velocity_grid}
