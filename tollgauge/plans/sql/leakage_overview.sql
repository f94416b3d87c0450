WITH worst AS (SELECT * FROM {top_leakage} WHERE position <= 3),
city AS (SELECT count(*) AS entering_trips, count(*) FILTER (leaks) AS leaked_trips FROM {entering_facts})
SELECT *, leaked_trips / nullif(entering_trips, 0) AS leakage_rate, leaked_trips * 2.75::DOUBLE AS lost_revenue,
       (SELECT coalesce(list(pickup_loc ORDER BY position), []) FROM worst) AS worst_locations,
       (SELECT coalesce(sum(total_trips - compliant_trips), 0) FROM worst) / nullif(leaked_trips, 0) AS worst_share
FROM city
