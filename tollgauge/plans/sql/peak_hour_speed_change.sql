SELECT period,
       avg(avg_speed) FILTER (src_year = 2024) AS avg_before, avg(avg_speed) FILTER (src_year = 2025) AS avg_after,
       avg_after - avg_before AS delta, 100 * delta / avg_before AS pct
FROM (VALUES ('peak', true), ('off_peak', false)) periods(period, is_peak)
LEFT JOIN {velocity_grid} ON is_peak = (hour IN (8, 9, 17, 18))
GROUP BY period
